"""Near-duplicate documents: banded MinHash candidates, verified in sequence.

Texts become sets of word shingles.  Documents with equal sets form one class
at once.  Class representatives that share a band of MinHash values are
candidates; their signatures are compared a batch at a time, and a pair is
given up as soon as the posterior chance that it reaches the wanted similarity
falls below ``miss``.  What survives is checked on the full sets, so every
link is exact.

Inside a band bucket nobody is paired with everybody.  Each document is first
compared with a few others from its buckets, which joins nearly all of a large
group.  Buckets that still hold several groups are then compared whole: their
documents are packed into blocks of a few megabytes and every two blocks that
meet in a bucket are compared inside one task.  Large groups just below the
wanted similarity so cost arithmetic, but no row for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.llm.graph import components
from jobfeed.llm.words import documents, judging_every_row, mix, saved, shingle_sets, split_words, text_slices
from jobfeed.session import run_dir

BANDS, BAND_ROWS = 32, 4  # a pair at similarity 0.75 shares no band with a chance of 5e-6
BATCH = 16
FIRST_TRIES = 4
BLOCK_BYTES = 2 << 20
TILE, VOCABULARY = 128, 4096  # documents and shingles compared at once
SET_KEY = ["n_shingles", "set_a", "set_b"]


def signatures(sets: list[np.ndarray], hashes: int) -> np.ndarray:
    """One row of MinHash values for each non-empty set."""
    start = np.cumsum([0] + [len(s) for s in sets])[:-1]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    salts = mix(np.arange(2 * hashes) + 7).astype(np.uint32).reshape(2, -1)
    return np.stack([np.minimum.reduceat(values * (a | np.uint32(1)) + b, start) for a, b in salts.T], axis=1)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """A 64-bit key for every band of each signature."""
    parts = signature.reshape(len(signature), BANDS, BAND_ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(31) + parts[:, :, k])
    return key.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            sets = shingle_sets(split_words(data, offsets, fold_case=True), words)
            filled = [i for i, s in enumerate(sets) if len(s)]
            keys: list = [None] * len(sets)
            if filled:
                for i, key in zip(filled, band_keys(signatures([sets[i] for i in filled], BANDS * BAND_ROWS))):
                    keys[i] = key
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(row, len(sets)),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "set_b": np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "buckets": pa.array(keys, pa.list_(pa.int64()))})


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            sets = shingle_sets(split_words(data, offsets, fold_case=True), words)
            yield pa.record_batch({
                "doc": batch.column("doc_id").slice(row, len(sets)),
                "signature": pa.array([s.tobytes() for s in signatures(sets, BANDS * BAND_ROWS)], pa.binary()),
                "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})


def least_matches(similarity: float, miss: float) -> list[int]:
    """For each batch end n, the fewest equal values with P(similarity reached | matches of n) >= miss.

    With a uniform prior the posterior is a Beta distribution, whose tail is
    the binomial sum below.
    """
    def chance(matches: int, n: int) -> float:
        return sum(comb(n + 1, k) * similarity ** k * (1 - similarity) ** (n + 1 - k) for k in range(matches + 1))
    return [next(m for m in range(n + 1) if m == n or chance(m, n) >= miss)
            for n in range(BATCH, BANDS * BAND_ROWS + 1, BATCH)]


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values every set on the left has in common with every set on the right."""
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    total = np.zeros((len(left), len(right)), np.float32)

    def marks(sets: list[np.ndarray], some: np.ndarray) -> np.ndarray:
        out = np.zeros((len(sets), len(some)), np.float32)
        for row, values in zip(out, sets):
            at = np.searchsorted(some, values)
            at[at == len(some)] = 0
            row[at[some[at] == values]] = 1
        return out
    for k in range(0, len(both), VOCABULARY):
        total += marks(left, both[k:k + VOCABULARY]) @ marks(right, both[k:k + VOCABULARY]).T
    return total


def _links_between(left: list[dict], right: list[dict], percent: int, bounds: list[int]) -> Iterator[np.ndarray]:
    """Rows (a, b) of documents of two blocks, in different groups, whose full sets are similar enough."""
    ids, parts, marks, sets = zip(*((np.array([d["doc"] for d in side]), np.array([d["part"] for d in side]),
                              np.frombuffer(b"".join(d["signature"] for d in side), np.uint32).reshape(len(side), -1),
                              [np.frombuffer(d["shingles"], np.uint64) for d in side]) for side in (left, right)))
    for start in range(0, len(left), TILE):
        one, other = np.nonzero(parts[0][start:start + TILE, None] != parts[1])
        one, matches = one + start, np.zeros(len(one), int)
        for i, bound in enumerate(bounds):
            part = slice(i * BATCH, (i + 1) * BATCH)
            matches += (marks[0][one, part] == marks[1][other, part]).sum(axis=1)
            one, other, matches = (v[matches >= bound] for v in (one, other, matches))
        if not len(one):
            continue
        rows, row_of = np.unique(one, return_inverse=True)
        columns, column_of = np.unique(other, return_inverse=True)
        shared = shared_shingles([sets[0][i] for i in rows], [sets[1][i] for i in columns])[row_of, column_of]
        sizes = [np.array([len(s) for s in side]) for side in sets]
        keep = 100 * shared.astype(int) >= percent * (sizes[0][one] + sizes[1][other] - shared.astype(int))
        yield np.sort(np.stack([ids[0][one[keep]], ids[1][other[keep]]], axis=1), axis=1)


def stars(links: np.ndarray) -> np.ndarray:
    """Link every document of the links (a, b) to the least one it hangs together with, and to no other."""
    nodes, ends = np.unique(links, return_inverse=True)
    ends, least, before = ends.reshape(-1, 2), np.arange(len(nodes)), None
    while before is None or (least != before).any():
        before, low = least.copy(), least[ends].min(axis=1)
        for side in ends.T:
            np.minimum.at(least, side, low)
        least = least[least]
    return np.stack([nodes[least], nodes], axis=1)[least != np.arange(len(nodes))]


def _similar(batches: Iterator[pa.RecordBatch], percent: int, bounds: list[int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(batch.num_rows):
            left, right = (batch.column(c)[k].as_py() for c in ("block_a", "block_b"))
            found = list(_links_between(left, right, percent, bounds))
            if found:
                a, b = stars(np.concatenate(found)).T.copy()
                yield pa.record_batch({"a": a, "b": b})


def compared(pairs: DataFrame, blocks: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links (a, b) that hold together what is similar in every pair of blocks (a, b)."""
    for side in "ab":
        pairs = pairs.join(blocks.select(F.col("id").alias(side), F.col("block").alias(f"block_{side}")), side)
    return pairs.select("block_a", "block_b").mapInArrow(
        partial(_similar, percent=percent, bounds=least_matches(percent / 100, miss)), "a long, b long")


def _with_a_few(members: DataFrame) -> DataFrame:
    """Pair each document with one other member of its buckets in each of FIRST_TRIES random orders."""
    orders = [f"order{k}" for k in range(FIRST_TRIES)]
    heads = members.groupBy("bucket").agg(*(
        F.min(F.struct(F.xxhash64("doc", F.lit(k)).alias("rank"), "doc")).alias(o) for k, o in enumerate(orders)))
    tries = members.join(heads, "bucket").groupBy("doc").agg(*(
        F.min(F.when(F.col(f"{o}.doc") != F.col("doc"), F.col(o))).alias(o) for o in orders))
    return (tries.select("doc", F.explode(F.array(*(f"{o}.doc" for o in orders))).alias("other"))
            .where("other IS NOT NULL")
            .select(F.least("doc", "other").alias("a"), F.greatest("doc", "other").alias("b")).distinct())


def _packed(members: DataFrame, folder: str) -> DataFrame:
    """(doc, part, only, id): each document's block, filled with others of its largest bucket.

    A group that fills blocks there has some of its own, and ``only`` names it.
    """
    crowds = members.groupBy("bucket").agg(F.count("*").alias("crowd"))
    homes = (members.join(crowds, "bucket").groupBy("doc", "part", "bytes")
             .agg(F.max(F.struct("crowd", "bucket"))["bucket"].alias("home")))
    homes = saved(homes, f"{folder}/homes")
    sizes = homes.groupBy("home", "part").agg(F.sum("bytes").alias("bytes"))
    sizes = sizes.withColumn("only", F.when(F.col("bytes") >= BLOCK_BYTES, F.col("part")))
    slices = sizes.groupBy("home", "only").agg(F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("slices"))
    slices = sizes.drop("bytes").alias("s").join(slices.alias("n"), (F.col("s.home") == F.col("n.home")) & F.col("s.only").eqNullSafe(
        F.col("n.only"))).select("s.*", "slices")
    return saved(homes.join(slices, ["home", "part"]).select(
        "doc", "part", "only", F.xxhash64("home", "only", F.pmod(F.xxhash64("doc"), "slices")).alias("id")), f"{folder}/packed")


def _meeting(members: DataFrame, packed: DataFrame) -> DataFrame:
    """Pairs (a, b) of blocks with documents in a common bucket, a block with itself included.

    Blocks that hold one and the same group are not compared: it hangs together already.
    """
    met = members.select("bucket", "doc").join(packed, "doc").select("bucket", "id", "only").distinct()
    return (met.toDF("bucket", "a", "only_a").join(met.toDF("bucket", "b", "only_b"), "bucket")
            .where("a <= b AND coalesce(only_a != only_b, true)").select("a", "b").distinct())


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 75, miss: float = 1e-6) -> DataFrame:
    """Group the documents (doc_id, text) whose shingle sets are at least ``percent`` similar.

    Returns doc_id, n_shingles, component_id (the least doc_id reachable over
    links) and kept (doc_id = component_id), a row for each input row with an
    id.  Null and empty texts have no shingles and stay alone.  Texts shorter
    than a shingle count as one.  Rows that repeat an id are one document.
    Other columns are ignored.  Only A-Z are folded to lower case.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    sketches = saved(docs.mapInArrow(
        partial(_sketch, words=words),
        "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>"), f"{folder}/sketches")
    classes = (sketches.where("n_shingles > 0").groupBy(SET_KEY)
               .agg(F.min("doc_id").alias("doc"), F.first("buckets").alias("buckets")))
    set_bytes = (F.col("n_shingles") * 8 + BANDS * BAND_ROWS * 4).alias("bytes")
    entries = saved(classes.select("doc", set_bytes, F.explode("buckets").alias("bucket")), f"{folder}/entries")
    crowded = entries.groupBy("bucket").agg(F.min("doc").alias("lo"), F.max("doc").alias("hi")).where("lo < hi")
    members = saved(entries.join(crowded.select("bucket"), "bucket"), f"{folder}/members")
    wanted = members.select(F.col("doc").alias("doc_id")).distinct()
    items = saved(docs.where("text IS NOT NULL").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                  .mapInArrow(partial(_sets, words=words), "doc long, signature binary, shingles binary"),
                  f"{folder}/items")

    alone = items.select(F.col("doc").alias("id"), F.array(
        F.struct("doc", F.col("doc").alias("part"), "signature", "shingles")).alias("block"))
    links = saved(compared(_with_a_few(members), alone, percent, miss), f"{folder}/first-links")
    parts = components(links, f"{folder}/first-parts")
    grouped = (members.join(parts.withColumnRenamed("node", "doc"), "doc", "left")
               .select("bucket", "doc", "bytes", F.coalesce("component", "doc").alias("part")))
    mixed = grouped.groupBy("bucket").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).where("lo < hi")
    members = saved(grouped.join(mixed.select("bucket"), "bucket", "left_semi"), f"{folder}/mixed")
    if not members.isEmpty():
        packed = _packed(members, folder)
        blocks = saved(items.join(packed, "doc").groupBy("id").agg(
            F.collect_list(F.struct("doc", "part", "signature", "shingles")).alias("block")), f"{folder}/blocks")
        more = saved(compared(_meeting(members, packed), blocks, percent, miss), f"{folder}/links")
        parts = components(links.union(more), f"{folder}/parts")

    groups = (classes.select(*SET_KEY, "doc").join(parts.withColumnRenamed("node", "doc"), "doc", "left")
              .select(*SET_KEY, F.coalesce("component", "doc").alias("doc")))
    return (sketches.join(groups, SET_KEY, "left")
            .select("doc_id", "n_shingles", F.coalesce("doc", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(documents(spark, data_dir))


@judging_every_row
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without all but the first of each near-duplicate group.

    One row stays of those that repeat an id.  Rows without an id count as
    documents after all others.
    """
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.dropDuplicates(["doc_id"]).join(kept, "doc_id", "left_semi").select(docs.columns)
