"""Edited token counts against encoding each edited text from the start."""

import random

import numpy as np
from pyspark.sql import functions as F

from jobfeed.llm import token_trees
from jobfeed.llm.token_trees import apply_edit, build_tree, count_tokens, counter, read_ranks, recount


def random_text(pick, n):
    """Invented text with many places where cuts depend on what follows."""
    return "".join(pick.choices([" ", " ", "  ", "\n", "'", "'re", "'ll", "a", "the", "tion", "é", "日", "7", "42", "!", "\t ", "re", "s"], k=n))


def test_any_edits_give_the_count_of_the_edited_text(monkeypatch):
    monkeypatch.setattr(token_trees, "LEAF", 4)
    count, pick = counter(read_ranks()), random.Random(6)
    for _ in range(400):
        text = random_text(pick, pick.choice([0, 1, 5, 60, 400]))
        tree = build_tree(text, count)
        for _ in range(6):
            start = pick.randint(0, len(text))
            stop = min(len(text), start + pick.choice([0, 1, 3, 50]))
            new = random_text(pick, pick.choice([0, 1, 3, 30]))
            want = text[:start] + new + text[stop:]
            text, tree, _ = apply_edit(text, tree, start, stop, new, count)
            assert text == want
            assert tree[1].tolist() == [len(text), len(count.encoding.encode_ordinary(text))]
            inner = np.arange(1, len(tree) // 2)
            assert (tree[inner] == tree[2 * inner] + tree[2 * inner + 1]).all()


def test_a_long_inserted_passage_gets_leaves_of_its_own():
    count, pick = counter(read_ranks()), random.Random(7)
    text = "a short text that an edit makes long "
    passage = "words of a passage that was put in " * 3300
    text, tree, size = apply_edit(text, build_tree(text, count), 8, 8, passage, count)
    assert size >= len(passage)
    for _ in range(50):
        at = pick.randrange(len(text))
        text, tree, size = apply_edit(text, tree, at, at + 1, pick.choice(["x", " y z", ""]), count)
        assert size < 1500
    assert tree[1].tolist() == [len(text), len(count.encoding.encode_ordinary(text))]


def test_only_the_edited_region_is_encoded(spark):
    text = "some words of a text that is long enough " * 500
    edits = [(100, 103, "XY"), (15000, 15000, " new words here"), (-5, 2, None), (None, 3, "x"), (10 ** 7, 10 ** 7, "end")]
    rows = [(1, text, edits, 0), (2, None, [(0, 0, "fresh")], 0), (3, "", None, 0), (3, "", None, 0), (4, "a b", [], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,stop:int,text:string>>, tree int")
    got = recount(count_tokens(docs)).orderBy("doc_id").collect()
    count = counter(read_ranks()).encoding
    assert [r.n_tokens for r in got] == [len(count.encode_ordinary(r.text)) for r in got]
    assert [r.before for r in got] == [len(count.encode_ordinary(t or "")) for _, t, *_ in rows]
    assert 0 < got[0].encoded_chars < 2000 and got[1].text == "fresh"
    assert recount(count_tokens(docs.where(F.lit(False)))).count() == 0
