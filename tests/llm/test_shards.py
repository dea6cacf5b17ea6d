"""Shards: every row once, near-equal bytes, gapless slots, hot sources included."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from jobfeed.llm import shards
from jobfeed.llm.shards import shard_by_bytes


@pytest.mark.parametrize("count", [1, 5, 24])
def test_shards_are_even_and_complete(spark, monkeypatch, count):
    monkeypatch.setattr(shards, "SLOT_ROWS", 20)
    pick = random.Random(9)
    rows = [(i, "é" * int(pick.paretovariate(1.2) * 20 % 900), "big" if i % 3 else f"s{i % 40}", pick.choice(["en", None]))
            for i in range(3000)] + [(7000, None, None, None), (7001, "", "big", "en"), (None, "x", "s1", "en")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = shard_by_bytes(docs.withColumn("size", F.lit("x")), count).collect()
    key = lambda d, s: (d is None, d or 0, s)
    assert sorted((key(r.doc_id, r.size), r.text_crc32) for r in got) == sorted(
        (key(d, len((t or "").encode()) + 8), zlib.crc32((t or "").encode())) for d, t, *_ in rows)
    sizes, slots = {}, {}
    for r in got:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(sizes) == list(range(count))
    assert max(sizes.values()) - min(sizes.values()) <= 3 * max(r.size for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark):
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string, source string, lang string")).count() == 0
