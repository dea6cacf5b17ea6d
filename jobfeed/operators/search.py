"""Answer many text searches over a table of offers at once."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from jobfeed.session import shared_dir

# How much a word's further occurrences and an offer's length count.
REPEATS, LENGTH = 1.2, 0.75


def words_of(text: str | None) -> list[str]:
    """Runs of letters and digits, without differences of case and accents."""
    plain = "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.combining(c))
    return re.findall(r"[^\W_]+", plain.casefold())


@F.pandas_udf(ArrayType(StringType()))
def words(text: pd.Series) -> pd.Series:
    return text.map(words_of)


def search_offers(offers: DataFrame, searches: Iterable[str], k: int = 20) -> DataFrame:
    """The k best offers (uid, title, description) for each search, by BM25.

    Returns search, rank from 1, uid, title and score, rounded to six decimals;
    equal scores rank by ascending uid.  Offers without any word of a search are
    left out, and equal searches count once.  Only words that searches name leave
    the tasks that read the offers.
    """
    spark = offers.sparkSession
    shared_dir(spark)
    asked = [(search, word) for search in dict.fromkeys(searches) for word in dict.fromkeys(words_of(search))]
    asked = spark.createDataFrame(asked, "search string, word string")
    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))
    told = offers.select("uid", "title", words(text).alias("words")).checkpoint()
    count, mean = told.agg(F.count("*"), F.avg(F.size("words"))).first()
    found = (told.select("uid", "title", F.size("words").alias("length"), F.explode("words").alias("word"))
             .join(asked.select("word").distinct(), "word", "left_semi")
             .groupBy("uid", "title", "length", "word").agg(F.count("*").alias("times")))
    holding = found.groupBy("word").agg(F.count("*").alias("offers"))
    rarity = F.log(1 + (count - F.col("offers") + 0.5) / (F.col("offers") + 0.5))
    weight = (REPEATS + 1) * F.col("times") / (F.col("times") + REPEATS * (1 - LENGTH + LENGTH * F.col("length") / (mean or 1.0)))
    scores = (found.join(asked.join(holding, "word"), "word").groupBy("search", "uid", "title")
              .agg(F.round(F.sum(rarity * weight), 6).alias("score")))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "uid")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("search", "rank", "uid", "title", "score"))
