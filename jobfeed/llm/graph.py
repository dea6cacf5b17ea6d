"""Connected components of a link table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobfeed.llm.words import saved


def _hang_on_least(pairs: DataFrame, only_larger: bool) -> DataFrame:
    """Link every node's neighbours to the least node among them and itself."""
    least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = pairs.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = moved.where("a > b")
    return moved if only_larger else moved.union(least.where("a > least"))


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the least node reached.

    Each round hangs neighbours on their least neighbour, first from below and
    then from above, until nothing moves: trees of any depth become stars in a
    number of rounds that grows with the logarithm of their size.  Only
    partial aggregates and joins on node ids are used, so a node with very
    many links is combined before the shuffle or split by skew handling.
    A table without links gives no rows.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    mark, step = None, 0
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours move to the least neighbour; the node itself follows in the next half.
        raised = _hang_on_least(both, True).union(
            edges.groupBy("a").agg(F.min("b").alias("b"))).distinct()
        edges = saved(_hang_on_least(raised, False).distinct(), f"{folder}/components-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark, step = now, step + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b")).distinct()
