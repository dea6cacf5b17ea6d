"""Shards of near-equal bytes, cut as a k-d tree over document metadata.

The tree starts with all documents.  Each node is cut along the metadata
dimension in which it is widest, at the weighted median by bytes, until there
is a leaf for every shard.  Medians are found digit by digit: a histogram of
bytes over 4,096 steps finds the step that holds the median, and the next one
looks inside that step only.  The last digits come from a hash of the
document, so a source that holds a third of all rows is cut like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobfeed.llm.words import documents, saved
from jobfeed.session import run_dir

DIGIT = 12  # bits of a histogram; a position is one digit of metadata and two of hash
SLOT_ROWS = 50_000  # rows that are numbered together


def _pick(values: list[int], node: Column) -> Column:
    return F.element_at(F.lit(values), node + 1)


def _split(points: DataFrame, leaves: list[int]) -> tuple[list[int], list[int]]:
    """The widest dimension of every node, and the position where its bytes are cut."""
    width = [F.max(F.col("levels")[d]) - F.min(F.col("levels")[d]) for d in range(3)]
    nodes = {r.node: r for r in points.groupBy("node").agg(
        F.array(*width).alias("width"), F.sum("size").alias("bytes")).collect()}
    dimension = [0] * len(leaves)
    target = [0] * len(leaves)
    for n, r in nodes.items():
        dimension[n] = max(range(3), key=lambda d: r.width[d])
        target[n] = r.bytes * (leaves[n] // 2) // leaves[n]
    cut = [0] * len(leaves)
    place = F.element_at("levels", _pick(dimension, F.col("node")) + 1).cast("long") * 2 ** (2 * DIGIT) + F.col("tie")
    for digit in (2, 1, 0):
        high = F.shiftright(place, digit * DIGIT)
        inside = F.shiftright(high, DIGIT) == _pick(cut, F.col("node"))
        steps = points.where(inside).groupBy("node", high.alias("step")).agg(F.sum("size").alias("bytes"))
        total = F.sum("bytes").over(Window.partitionBy("node").orderBy("step"))
        reached = (steps.withColumn("total", total).where(F.col("total") > _pick(target, F.col("node")))
                   .groupBy("node").agg(F.min(F.struct("step", (F.col("total") - F.col("bytes")).alias("before"))).alias("at")))
        cut = [c << DIGIT for c in cut]
        for r in reached.collect():
            cut[r.node] = r["at"].step
            target[r.node] -= r["at"].before
    return dimension, cut


def shard_by_bytes(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Deal the documents (doc_id, text, source, lang) into shards of near-equal bytes.

    Returns doc_id, size (UTF-8 bytes of the text, 0 for null, and 8 more),
    text_crc32, shard (from 0) and slot (gapless from 0 within a shard), a row
    for each input row, whatever is null in it.  Shards differ by a few
    documents' size.  Identical rows stay together.  Driver and plan hold a
    few numbers for each shard only.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 8
    def level(value: Column) -> Column:
        return F.coalesce(F.pmod(F.crc32(value.cast("string")), F.lit(2 ** DIGIT)).cast("int"), F.lit(0))
    folder = run_dir(docs.sparkSession, "shards")
    points = saved(docs.select(
        F.col("doc_id").cast("long"), size.alias("size"), F.crc32(text).alias("text_crc32"),
        F.array(level(F.col("source")), level(F.col("lang")),
                F.least(F.log2(size) * 100, F.lit(2 ** DIGIT - 1)).cast("int")).alias("levels"),
        F.pmod(F.xxhash64("doc_id", text), F.lit(2 ** (2 * DIGIT))).alias("tie")), f"{folder}/points")

    leaves, nodes = [shards], points.withColumn("node", F.lit(0))
    while max(leaves) > 1:
        dimension, cut = _split(nodes, leaves)
        below, left, right = [], [], []
        for k in leaves:
            left.append(len(below))
            below += [k // 2, k - k // 2] if k > 1 else [1]
            right.append(len(below) - 1)
        node = F.col("node")
        place = F.element_at("levels", _pick(dimension, node) + 1).cast("long") * 2 ** (2 * DIGIT) + F.col("tie")
        nodes = nodes.withColumn("node", F.when(place < _pick(cut, node), _pick(left, node)).otherwise(_pick(right, node)))
        leaves = below

    groups = points.count() // (shards * SLOT_ROWS) + 1
    dealt = saved(nodes.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"), "tie",
                               F.pmod("tie", F.lit(groups)).alias("part")), f"{folder}/dealt")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("tie", "doc_id"))
    return dealt.withColumn("number", number).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 24 shards of near-equal bytes."""
    return shard_by_bytes(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
