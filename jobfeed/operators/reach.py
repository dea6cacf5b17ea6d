"""Shortest walks from start nodes over a table of links, in few rounds.

Listings are long chains of pages, and a walk of one link a round would need as
many rounds as the longest has pages.  Where a node has a single successor, the
walk therefore uses shortcuts of 2, 4, 8, ... links, each made by joining the
shorter ones with themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.session import shared_dir


def _walk(depth: Column, label: Column) -> Column:
    return F.struct(depth.alias("depth"), label.alias("label"))


def _follow(nodes: DataFrame, links: DataFrame, length: int) -> DataFrame:
    """The ends of links of this length from the nodes, with the best walk to each."""
    ends = nodes.join(links, nodes["node"] == links["src"]).select(
        F.col("dst").alias("node"), _walk(F.col("walk.depth") + length, F.col("walk.label")).alias("walk"))
    return ends.groupBy("node").agg(F.min("walk").alias("walk"))


def _better(found: DataFrame, known: DataFrame) -> DataFrame:
    """Nodes that are not known yet, or only by a longer walk."""
    old = known.select("node", F.col("walk").alias("old"))
    return found.join(old, "node", "left").where("old IS NULL OR walk < old").select("node", "walk")


def _merged(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.union(b).groupBy("node").agg(F.min("walk").alias("walk")).checkpoint()


def least_depths(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Every node that links (src, dst) lead to from the starts (node, label).

    Returns node, depth (the least number of links) and the label of the start
    that is that near, the smallest of several.  Cycles end; null nodes, labels
    and links are left out.
    """
    shared_dir(starts.sparkSession)
    links = links.select("src", "dst").dropna().distinct()
    single = (links.groupBy("src").agg(F.min("dst").alias("dst"), F.count("*").alias("n"))
              .where("n = 1").select("src", "dst").checkpoint())
    others = links.join(single, "src", "left_anti").checkpoint()
    shortcuts = [single]
    fresh = (starts.select("node", _walk(F.lit(0), F.col("label")).alias("walk")).where("node IS NOT NULL AND walk.label IS NOT NULL")
             .groupBy("node").agg(F.min("walk").alias("walk")).checkpoint())
    reached = fresh
    while not fresh.isEmpty():
        step = 0
        while True:
            if step == len(shortcuts):
                half = shortcuts[-1]
                shortcuts.append(half.join(half.select(F.col("src").alias("dst"), F.col("dst").alias("end")), "dst")
                                 .select("src", F.col("end").alias("dst")).checkpoint())
            ahead = _better(_follow(fresh, shortcuts[step], 2**step), fresh).checkpoint()
            if ahead.isEmpty():
                break
            fresh, step = _merged(fresh, ahead), step + 1
        reached = _merged(reached, fresh)
        fresh = _better(_follow(fresh, others, 1), reached).checkpoint()
    return reached.select("node", "walk.depth", "walk.label")
