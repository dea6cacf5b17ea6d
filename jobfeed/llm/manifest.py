"""A manifest of a table: one digest for all of it, and a short proof for each row.

Rows are the leaves of binary trees of SHA-256 digests, one tree for each group
of rows; the trees' roots are the leaves of a last tree, whose root stands for
the table.  A row's proof holds the sibling of each node on its way to the root,
so anyone who knows the root can check a row without the others.

Proofs are put together by pointer jumping.  At first each node holds the step to
its parent.  Joining the nodes with themselves lets each take over the steps of the
node it points to, which doubles its reach, so a tree of a billion leaves takes
five joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jobfeed.llm.words import documents, saved
from jobfeed.session import run_dir

BLOCK_LEVELS = 12  # levels of a tree that one pass builds, from blocks of 2**12 nodes
LEFT, RIGHT, ALONE = b"<", b">", b"="  # where a step's sibling stands; a node alone is hashed by itself


def sha(*digests: bytes) -> bytes:
    """The digest of digests, which are read as lower-case hex text."""
    return hashlib.sha256("".join(d.hex() for d in digests).encode()).digest()


def steps_of(proof: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Each step of a proof: where the sibling stands, and its digest."""
    at = 0
    while at < len(proof):
        side, size = proof[at:at + 1], 0 if proof[at:at + 1] == ALONE else 32
        yield side, proof[at + 1:at + 1 + size]
        at += 1 + size


def root_of(leaf: bytes, proof: bytes) -> bytes:
    """The root that a leaf and its proof lead to."""
    for side, sibling in steps_of(proof):
        leaf = sha(sibling, leaf) if side == LEFT else sha(leaf, sibling) if side == RIGHT else sha(leaf)
    return leaf


def leaf_digest(columns: list[Column]) -> Column:
    """The hex digest of a row: of each value its length in bytes, ``:`` and the value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(df: DataFrame, order: list[str], path: str) -> DataFrame:
    """Add each row's place in its ``tree`` (at, from 0) and the tree's row count (n).

    Rows are sorted over all tasks, so a large tree is dealt to many of them,
    and equal rows too.  Only a count for each tree and task goes through a window.
    """
    df = df.withColumn("tie", F.monotonically_increasing_id())
    df = df.repartitionByRange("tree", *order, "tie").sortWithinPartitions("tree", *order, "tie").drop("tie")
    df = saved(df.withColumn("at", F.monotonically_increasing_id())
               .withColumn("task", F.shiftright("at", 33)), path)
    tree = Window.partitionBy("tree")
    counts = df.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    counts = counts.select("tree", "task", F.sum("rows").over(tree).alias("n"), (
        F.sum("rows").over(tree.orderBy("task")) - F.col("rows") - F.col("first")).alias("shift"))
    return df.join(counts, ["tree", "task"]).withColumn("at", F.col("at") + F.col("shift")).drop("task", "shift")


def _grow(batches: Iterator[pa.RecordBatch], base: int, levels: int) -> Iterator[pa.RecordBatch]:
    """The steps of all nodes in blocks of siblings, and each block's last node (without a step)."""
    for batch in batches:
        out = []
        for tree, block, n, nodes in zip(*(batch.column(c).to_pylist() for c in ("tree", "block", "n", "nodes"))):
            level, at, nodes = base, block << levels, [node["digest"] for node in nodes]
            while n > 1 and level < base + levels:
                pairs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
                for i, pair in enumerate(pairs):
                    steps = [RIGHT + pair[1], LEFT + pair[0]] if len(pair) == 2 else [ALONE]
                    out += [(tree, level, at + 2 * i + j, n, None, step) for j, step in enumerate(steps)]
                nodes, level, at, n = [sha(*pair) for pair in pairs], level + 1, at // 2, (n + 1) // 2
            out.append((tree, level, at, n, nodes[0], None))
        yield pa.record_batch(list(zip(*out)) or [[]] * 6, schema=pa.schema([
            ("tree", pa.string()), ("level", pa.int32()), ("at", pa.int64()), ("n", pa.int64()), ("digest", pa.binary()),
            ("steps", pa.binary())]))


def grown(leaves: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Build the trees over leaves (tree, at, n, digest).

    Returns every node's step to its parent (tree, level, at, steps), and the roots (tree, digest).
    """
    level, nodes, steps, roots = 0, leaves, None, None
    while True:
        blocks = (nodes.groupBy("tree", F.shiftright("at", BLOCK_LEVELS).alias("block"))
                  .agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "digest"))).alias("nodes")))
        made = saved(blocks.mapInArrow(partial(_grow, base=level, levels=BLOCK_LEVELS), "tree string, level int, "
                                       "at long, n long, digest binary, steps binary"), f"{path}/level-{level}")
        own = made.where("steps IS NOT NULL").select("tree", "level", "at", "steps")
        done = made.where("digest IS NOT NULL AND n = 1").select("tree", "digest")
        steps, roots = (own, done) if steps is None else (steps.union(own), roots.union(done))
        nodes, level = made.where("digest IS NOT NULL AND n > 1").select("tree", "at", "n", "digest"), level + BLOCK_LEVELS
        if nodes.isEmpty():
            return steps, roots


def joined_steps(steps: DataFrame, path: str) -> DataFrame:
    """All steps of each leaf up to its root (tree, at, steps), from every node's step to its parent."""
    reach, height = 1, (steps.agg(F.max("level")).first()[0] or 0) + 1
    while reach < height:
        # Of nodes that reach so far, only those on every second of their levels are needed any more.
        own = steps.where(F.col("level") % (2 * reach) == 0).withColumn("above", F.shiftright("at", reach))
        above = steps.where(F.col("level") % (2 * reach) == reach).select(
            "tree", (F.col("level") - reach).alias("level"), F.col("at").alias("above"), F.col("steps").alias("more"))
        steps = own.join(above, ["tree", "level", "above"], "left").select(
            "tree", "level", "at", F.concat("steps", F.coalesce("more", F.lit(b""))).alias("steps"))
        steps, reach = saved(steps, f"{path}/reach-{reach}"), 2 * reach
    return steps.where("level = 0").drop("level")


def manifest(rows: DataFrame, columns: list[str], *, group: str, order: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each row's ``order`` and ``keep`` columns, leaf, subroot and root (hex), and proof (binary).

    A leaf is a digest of the row's ``columns``.  Each value of ``group`` has a
    tree of its own, whose leaves ascend by ``order``; the subroots ascend by
    ``group``.  Null comes first in both.  Rows that repeat a value of ``order``
    ascend by their digests, and each has its own proof.  ``root_of(leaf, proof)``
    gives the root.  Columns to keep that are named like results are left out.
    An empty table gives no rows.
    """
    folder, results = run_dir(rows.sparkSession, "manifest"), ["leaf", "subroot", "root", "proof"]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = saved(rows.select(tree.alias("tree"), F.col(order).alias("key"),
                               F.unhex(leaf_digest([F.col(c) for c in columns])).alias("digest"),
                               F.struct(order, *keep).alias("row")), f"{folder}/rows")
    leaves = numbered(leaves, ["key", "digest"], f"{folder}/leaves")
    steps, subroots = grown(leaves.select("tree", "at", "n", "digest"), f"{folder}/trees")
    tops = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), ["key"], f"{folder}/subroots")
    last_steps, roots = grown(tops.select("tree", "at", "n", "digest"), f"{folder}/top")
    root = roots.first()
    own, last = joined_steps(steps, f"{folder}/trees"), joined_steps(last_steps, f"{folder}/top")
    tops = tops.join(last, ["tree", "at"], "left").select(
        F.col("key").alias("tree"), F.col("digest").alias("subroot"), F.col("steps").alias("last"))
    own = leaves.join(own, ["tree", "at"], "left").join(tops, "tree")
    none = F.lit(b"")
    return own.select(*[F.col(f"row.{c}") for c in dict.fromkeys([order, *keep]) if c not in results],
                      F.lower(F.hex("digest")).alias("leaf"), F.lower(F.hex("subroot")).alias("subroot"),
                      F.lit(root and root["digest"].hex()).cast("string").alias("root"),
                      F.concat(F.coalesce("steps", none), F.coalesce("last", none)).alias("proof"))


@F.arrow_udf(StringType())
def siblings_digest(proof: pa.Array) -> pa.Array:
    """One hex digest of all siblings in a proof."""
    return pa.array([sha(*[sibling for _, sibling in steps_of(p.as_py())]).hex() for p in proof], pa.string())


@F.arrow_udf(StringType())
def folded_root(leaf: pa.Array, proof: pa.Array) -> pa.Array:
    """The root that a leaf (hex) and its proof lead to."""
    return pa.array([root_of(bytes.fromhex(a.as_py()), b.as_py()).hex() for a, b in zip(leaf, proof)], pa.string())


def checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked after a change to the character count of every seventh or so.

    The documents whose id has a CRC-32 that seven divides are changed; their
    proofs must not lead to the root any more, those of all others must.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    other = leaf_digest([F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns])
    docs = documents(spark, data_dir).withColumn("changed_leaf", F.when(changed, other))
    checked = manifest(docs, columns, group="lang", order="doc_id", keep=("changed_leaf",))
    checked = checked.withColumns({"proof_sha256": siblings_digest("proof"),
                                   "folded_root": folded_root(F.coalesce("changed_leaf", "leaf"), "proof")})
    return checked.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))
