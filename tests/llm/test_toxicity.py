"""Toxicity: held-out accuracy on generated texts, unseen misspellings included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobfeed.llm.toxicity import SIZES, gram_buckets, learn, toxicity
from jobfeed.llm.words import text_slices


def made_up_texts(seed, count, insults):
    """Invented syllable texts; half of them hold some of the given mild insults."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choices(["an", "er", "tion", "sh", "le", "ou", "st", "re"], k=pick.randint(1, 4)))
    rows = []
    for i in range(count):
        words = [word() for _ in range(pick.randint(5, 300))]
        for _ in range(len(words) // 15 + 1 if i % 2 else 0):
            words.insert(pick.randrange(len(words)), pick.choice(insults))
        rows.append((seed * 10000 + i, " ".join(words), i % 2))
    return rows


@pytest.fixture(scope="module")
def scorer(spark):
    rows = made_up_texts(1, 600, ["numbskull", "blockhead", "nitwit"])
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return learn(table, table.select("doc_id", "toxic", F.lit(0.9).alias("score")))


@pytest.mark.parametrize("insults", [["numbskull", "blockhead", "nitwit"], ["Numbskul", "blockheaad", "NITWITS"]])
def test_unseen_texts_and_misspellings(spark, scorer, insults):
    rows = made_up_texts(2, 200, insults)
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    score = {r.doc_id: r.score for r in toxicity(docs, scorer).collect()}
    assert np.mean([(score[i] >= 0.5) == bool(toxic) for i, _, toxic in rows]) > 0.95


def test_odd_rows_get_a_score(spark, scorer):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (None, "x"), (4, "y"), (4, "y")], "doc_id long, text string")
    rows = toxicity(docs, scorer).collect()
    assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity(docs, learn(docs, none)).collect()] == [0.5] * 6
    assert toxicity(docs.limit(0), scorer).count() == 0


def test_grams_stay_within_words():
    import pyarrow as pa
    [(_, data, offsets)] = text_slices(pa.array(["ab c", None, "Ab", "abcd\tc"]))
    for size, (bucket, start) in zip(SIZES, gram_buckets(data, offsets)):
        per_text = [sorted(bucket[a:b]) for a, b in zip(start[:-1], start[1:])]
        assert [len(t) for t in per_text] == [max(0, 5 - size) + max(0, 4 - size), 0, max(0, 5 - size),
                                              max(0, 7 - size) + max(0, 4 - size)]
        assert set(per_text[2]) <= set(per_text[0])
