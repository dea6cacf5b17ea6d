"""Shortest walks against a breadth-first search in memory."""

import random
from collections import defaultdict

import pytest

from jobfeed.operators.reach import least_depths


def breadth_first(starts, links):
    after = defaultdict(set)
    for a, b in links:
        after[a].add(b)
    found, edge = {}, defaultdict(set)
    for node, label in starts:
        edge[node].add(label)
    depth = 0
    while edge:
        found |= {node: (depth, min(labels)) for node, labels in edge.items()}
        ahead = defaultdict(set)
        for node in edge:
            for b in after[node] - set(found):
                ahead[b].add(found[node][1])
        edge, depth = ahead, depth + 1
    return found


@pytest.mark.parametrize("seed", range(4))
def test_walks_over_chains_cycles_and_forks(spark, seed):
    pick = random.Random(seed)
    links = [(i, i + 1) for i in range(70) if i % 23]  # chains of about twenty nodes
    links += [(pick.randrange(90), pick.randrange(90)) for _ in range(pick.choice([3, 12, 40]))]
    starts = [(pick.randrange(90), pick.choice("ab")) for _ in range(3)]
    table = spark.createDataFrame(links + links[:5] + [(None, 1), (2, None)], "src long, dst long")
    got = least_depths(spark.createDataFrame(starts + [(None, "a")], "node long, label string"), table)
    assert {r.node: (r.depth, r.label) for r in got.collect()} == breadth_first(starts, links)


def test_no_starts_and_no_links(spark):
    links = spark.createDataFrame([(1, 2)], "src long, dst long")
    starts = spark.createDataFrame([(1, "a")], "node long, label string")
    assert least_depths(starts.limit(0), links).count() == 0
    assert [tuple(r) for r in least_depths(starts, links.limit(0)).collect()] == [(1, 0, "a")]
