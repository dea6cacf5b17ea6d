"""Benchmark leaks against a plain alignment of every document with every item."""

import random

import numpy as np
import pytest

from jobfeed.llm import benchmark_leaks
from jobfeed.llm.benchmark_leaks import align, find_leaks


def plain_score(item, passage):
    above, best = [0] * (len(item) + 1), 0
    for word in passage:
        row = [0]
        for j, other in enumerate(item):
            row.append(max(0, above[j] + (2 if word == other else -1), above[j + 1] - 1, row[j] - 1))
        above, best = row, max(best, max(row))
    return best


def edited(pick, words, rate, word):
    out = []
    for w in words:
        kind = pick.random()
        out += [] if kind < rate / 3 else [word()] if kind < rate * 2 / 3 else [w, word()] if kind < rate else [w]
    return out


def made_up_tables():
    """Invented test items, and texts that hold them exactly, edited, in part or not at all."""
    pick = random.Random(2)
    word = lambda: "".join(pick.choices("abcdefg", k=3))
    items = [(i, [word() for _ in range(pick.randint(8, 40))]) for i in range(12)]
    docs = []
    for i in range(90):
        _, item = pick.choice(items)
        middle = edited(pick, item, pick.choice([0, 0.08, 0.15]), word) if i % 3 else item[:len(item) // 3]
        docs.append((i, [word() for _ in range(pick.randint(0, 60))] + middle + [word() for _ in range(30)]))
    return items, docs


@pytest.mark.parametrize("part_bytes", [1 << 20, 400])
def test_leaks_equal_plain_alignment(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(benchmark_leaks, "PART_BYTES", part_bytes)
    items, docs = made_up_tables()
    want = {(d, i): s for d, text in docs for i, item in items
            if (s := plain_score(item, text) / (2 * len(item))) >= 0.5}
    bench = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in items] + [(90, None), (91, ""), (92, "a b")],
                                  "item_id long, text string")
    table = spark.createDataFrame([(d, "\n".join(w), 1.0) for d, w in docs] + [(900, None, 1.0), (901, "", None)],
                                  "doc_id long, text string, score double")
    rows = find_leaks(table, bench).collect()
    got = {(r.doc_id, r.item_id): r.score for r in rows}
    texts, tests = dict(docs), dict(items)
    assert len(want) > 50 and got == want
    for r in rows:
        assert plain_score(tests[r.item_id], texts[r.doc_id][r.start:r.stop]) == round(r.score * 2 * len(tests[r.item_id]))


def test_batched_alignment_and_empty_tables(spark):
    pick = np.random.default_rng(1)
    pairs = [(pick.integers(2, 5, a).astype(np.uint64), pick.integers(2, 5, b).astype(np.uint64))
             for a, b in pick.integers(1, 15, (200, 2))]
    score, _ = align([p[0] for p in pairs], [p[1] for p in pairs])
    assert score.tolist() == [plain_score(a.tolist(), b.tolist()) for a, b in pairs]
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(none.withColumnRenamed("item_id", "doc_id"), none).count() == 0


def test_copies_without_a_run_of_unchanged_words_are_found(spark):
    item = [f"w{i}" for i in range(24)]
    texts = [[f"x{i}" if i % 4 == 3 else w for i, w in enumerate(item)],
             [f"x{i}" if i % 3 == 2 else w for i, w in enumerate(item)],
             [w for i, word in enumerate(item) for w in (word, f"x{i}")],
             item[:12], item[:11]]
    docs = spark.createDataFrame([(i, " ".join(["start"] * 50 + t + ["end"] * 50)) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.score for r in find_leaks(docs, bench).collect()}
    assert got == {i: plain_score(item, t) / 48 for i, t in enumerate(texts[:4])}


def test_texts_with_too_few_seeds_hold_nothing(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, "one w3 here and no more"), (1, item), (1, item), (2, "w3 " * 50)],
                                 "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, "here and")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.score) for r in find_leaks(docs.where("text != text OR doc_id = 2"), bench).collect()] == []
    assert [(r.doc_id, r.item_id, r.score) for r in find_leaks(docs, bench).collect()] == [(1, 1, 1.0)]
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, bench, least_words=2).collect()} == {(1, 1), (1, 2)}
