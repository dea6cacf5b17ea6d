"""Ranked search against a direct scoring of every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from jobfeed.llm import ranked_search
from jobfeed.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def direct(docs, queries, k):
    counts = [(i, Counter(TERM.findall((text or "").translate(A_TO_Z)))) for i, text in docs]
    filled, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    terms = {}
    for item, text in queries:
        terms.setdefault(item, set()).update(TERM.findall((text or "").translate(A_TO_Z)))
    out = []
    for item, own in terms.items():
        scores = []
        for doc, c in counts:
            m = 100 - 50 + 50 * sum(c.values()) * filled // total
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def made_up_tables():
    """Invented texts with many equal scores, odd characters, and rows without text, terms or id."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abÉé9", k=pick.randint(1, 3))) for _ in range(60)]
    text = lambda most: "".join(pick.choice(vocabulary) + pick.choice([" ", "-", "\n", "_.", "\x7f"])
                                for _ in range(pick.randint(1, most)))
    docs = [(i, text(40)) for i in range(150)] + [(i + 200, "b aé 9") for i in range(30)]
    docs += [(400, None), (401, ""), (402, " .-"), (None, "b 9"), (403, "a b " * 400_000), (7, text(9))]
    queries = [(i, text(12).upper()) for i in range(15)] + [(3, "b 9"), (50, None), (51, "nowhere"), (52, "..")]
    return docs, queries


@pytest.mark.parametrize("tile_terms, tile_scores, part_bytes", [(1024, 1 << 19, 8 << 20), (3, 40, 150)])
def test_search_equals_direct_scoring(spark, monkeypatch, tile_terms, tile_scores, part_bytes):
    docs, queries = made_up_tables()
    wide = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id int, text string, score int, rank int")
    table = spark.createDataFrame(queries, "item_id int, text string")
    monkeypatch.setattr(ranked_search, "PART_BYTES", part_bytes)
    monkeypatch.setattr(ranked_search, "TILE_TERMS", tile_terms)
    monkeypatch.setattr(ranked_search, "TILE_SCORES", tile_scores)
    assert sorted(map(tuple, search(wide, table, k=10).collect())) == direct(docs, queries, 10)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = docs.withColumnRenamed("doc_id", "item_id")
    assert search(docs.limit(0), queries).count() == search(docs, queries.limit(0)).count() == 0
    assert search(docs.selectExpr("doc_id", "'.' AS text"), queries).count() == 0
