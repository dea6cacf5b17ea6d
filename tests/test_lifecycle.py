"""Offer lifetimes, versions, pay and skills on small rows made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from jobfeed.functions.terms import terms_in


def day(n):
    return dt.datetime(2026, 4, n)


def test_terms_are_whole_words_in_any_case(spark):
    terms = ["sécurité", "vente", "Service Client", "client", "c++"]
    texts = {"SÉCURITÉ, vente.": ["sécurité", "vente"], "securite ventes prévente": [], "C++!": ["c++"],
             "service \n client": ["Service Client", "client"], "": [], None: []}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.found for r in rows.select("t", terms_in(F.col("t"), terms).alias("found")).collect()} == texts
