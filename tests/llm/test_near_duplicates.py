"""Near-duplicate groups against all pairs compared directly."""

import random
import re

from jobfeed.llm.graph import components
from jobfeed.llm.near_duplicates import drop_near_duplicates, near_duplicates
from jobfeed.session import run_dir


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def groups_by_hand(rows):
    sets = {d: shingles(t) for d, t in rows}
    group = {d: d for d in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def made_up_rows():
    """Invented texts: copies with more and more edits, short, empty, null and repeated ones."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "One\ttwo "), (6, "one two three"), (7, "É é x"),
            (8, "É é x")]
    for group in range(12):
        text = [word() for _ in range(pick.randint(20, 400))]
        for copy in range(8):
            edited = [word() if pick.random() < 0.006 * copy else w for w in text]
            rows.append((len(rows) + 100 * group + 50, " ".join(edited)))
    hot = [word() for _ in range(60)]
    rows += [(5000 + i, " ".join(hot[:i % 40] + [word()] + hot[i % 40 + 1:])) for i in range(120)]
    return rows


def test_groups_equal_direct_comparison(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, doc string, part int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == groups_by_hand(rows)


def test_large_groups_below_the_bound_are_compared_in_blocks(spark, monkeypatch):
    """Two invented groups of near copies, a few of which reach across; blocks hold only a few documents."""
    monkeypatch.setattr("jobfeed.llm.near_duplicates.BLOCK_BYTES", 8_000)
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    base = [word() for _ in range(120)]
    other = base[:98] + [word() for _ in range(22)]
    rows = []
    for text in (base, other):
        for _ in range(60):
            at = pick.randrange(1, len(text) - 1)
            rows.append((len(rows) + 1, " ".join(text[:at] + [word()] + text[at + 1:])))
    rows += [(500, " ".join(base[:105] + other[105:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == groups_by_hand(rows)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(3, "a b c d e f"), (3, "a b c d e f"), (4, "a b c d e f"), (None, "a b")]
    got = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, schema)).collect()))
    assert got == [(3, 2, 3, True), (3, 2, 3, True), (4, 2, 3, False)]


def test_components_of_a_long_chain(spark):
    pick = random.Random(3)
    names = pick.sample(range(1000), 60)
    links = list(zip(names[:40], names[1:41])) + list(zip(names[41:], names[42:]))
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long"), run_dir(spark, "chain")).collect()))
    assert got == {**dict.fromkeys(names[:41], min(names[:41])), **dict.fromkeys(names[41:], min(names[41:]))}


def test_rows_without_an_id_come_last_and_repeated_rows_are_one_document(spark):
    long = " ".join(f"w{i}" for i in range(30))
    rows = [("a", 1, long), ("a", 1, long), ("b", 2, long), ("c", None, long), ("d", None, long), ("d", None, long),
            ("e", 3, "alone"), ("e", 3, "alone"), ("f", 4, None), ("g", None, "other words"), ("h", None, None)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string")
    got = drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([rows[i] for i in (0, 6, 8, 9, 10)], key=str)
