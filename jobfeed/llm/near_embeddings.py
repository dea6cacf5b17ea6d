"""Near-duplicate embeddings: every vector searched in the graph of every shard.

Equal vectors are merged first and counted with their number.  The rest is
dealt into shards by hash, each with a small-world graph of its own, and every
block of vectors visits every shard.  A search whose beam holds nothing but
links may have missed some, so its vector is compared with the whole shard.  So
are some vectors of each visit, those with links first, and if a link was missing
for one of them, all vectors of the visit.  That costs less than wider beams.
Cosines are then taken again in double precision.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.llm import small_world
from jobfeed.llm.graph import components
from jobfeed.llm.words import saved
from jobfeed.session import run_dir

SHARD_ROWS, BLOCK_ROWS = 1 << 15, 1 << 12
PIECE_ROWS = 1 << 11  # points in a row of a stored graph: sorts hold a row of every spilled file in memory
VISITS = 1 << 8  # enough to keep a cluster busy; beyond, blocks grow, as each visit takes a whole graph along
PAIRS_AT_ONCE = 1 << 16
BEAM = 32
AUDITED = 16  # vectors of each visit that are compared with the whole shard
SLACK = 1e-4  # single-precision cosines this much below the bound are taken again


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(table: pa.Table) -> pa.Table:
    ids, vectors = table["vec_id"].to_numpy(), _unit(_matrix(table["embedding"]))
    graph = small_world.build(vectors.astype(np.float32))
    starts = range(0, len(ids), PIECE_ROWS)
    cut = lambda points: pa.array([points[at:at + PIECE_ROWS].tobytes() for at in starts], pa.binary())
    return pa.table({
        "dimension": table["dimension"].slice(0, len(starts)), "shard": table["shard"].slice(0, len(starts)),
        "piece": pa.array(range(len(starts)), pa.int32()), "ids": cut(ids), "vectors": cut(vectors),
        "links": cut(np.stack(graph.layers, axis=1).astype(np.int32)),
        "start": pa.array([graph.start] * len(starts), pa.int32())})


def adrift(graph: small_world.Graph) -> np.ndarray:
    """Points that no chain of links from the start reaches."""
    links, reached = graph.layers[-1], np.zeros(len(graph.points), bool)
    fresh = np.array([graph.start])
    while len(fresh):
        reached[fresh] = True
        fresh = np.unique(links[fresh])
        fresh = fresh[fresh >= 0]
        fresh = fresh[~reached[fresh]]
    return np.flatnonzero(~reached)


def _compared(graph: small_world.Graph, queries: np.ndarray, bound: float) -> list[np.ndarray]:
    """The points whose cosine reaches ``bound`` for each query, from a comparison with all points."""
    return [np.flatnonzero(hit) for at in range(0, len(queries), small_world.BATCH)
            for hit in queries[at:at + small_world.BATCH] @ graph.points.T >= bound]


def search(graph: small_world.Graph, queries: np.ndarray, bound: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, point) of all pairs whose cosine reaches ``bound``.

    Points that links don't reach are compared with every query.  A query whose
    beam holds nothing but links is compared with every point, and so are all
    queries if the audit shows that a search missed a link.
    """
    met: list[np.ndarray] = []
    full = np.zeros(len(queries), bool)
    apart = adrift(graph)
    for at in range(0, len(queries), small_world.BATCH):
        some = queries[at:at + small_world.BATCH]
        found, cosine = small_world.nearest(graph, some, BEAM)
        full[at:at + len(some)] = cosine[:, -1] >= bound
        beyond = some @ graph.points[apart].T >= bound
        met += [np.union1d(ids[hit], apart[more]) for ids, hit, more in zip(found, cosine >= bound, beyond)]
    for row, ids in zip(np.flatnonzero(full), _compared(graph, queries[full], bound)):
        met[row] = ids
    # One link may be the vector itself; those with more can show what a search misses.
    links = np.array([len(m) for m in met])
    order = np.argsort(-np.where(full, 0, links), kind="stable")
    order = order[:max(AUDITED, ((links > 1) & ~full).sum())]
    audited = order[np.linspace(0, len(order) - 1, min(AUDITED, len(order))).astype(int)]
    if any(len(met[row]) < len(ids) for row, ids in zip(audited, _compared(graph, queries[audited], bound))):
        met = _compared(graph, queries, bound)
    return np.repeat(np.arange(len(queries)), [len(m) for m in met]), np.concatenate(met)


def _confirmed(queries: np.ndarray, vectors: np.ndarray, row: np.ndarray, point: np.ndarray, cosine: float) -> np.ndarray:
    """Which pairs reach ``cosine`` in double precision."""
    sure = np.zeros(len(row), bool)
    for at in range(0, len(row), PAIRS_AT_ONCE):
        some = slice(at, at + PAIRS_AT_ONCE)
        sure[some] = np.einsum("pd,pd->p", queries[row[some]], vectors[point[some]]) >= cosine
    return sure


def _visit(pieces: pa.Table, block: pa.Table, cosine: float) -> pa.Table:
    pairs = [pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})]
    if len(pieces) and len(block):
        pieces = pieces.sort_by("piece")
        whole = lambda name, kind: np.frombuffer(b"".join(pieces[name].to_pylist()), kind)
        ids = whole("ids", np.int64)
        vectors = whole("vectors", np.float64).reshape(len(ids), -1)
        links = whole("links", np.int32).reshape(len(ids), -1, small_world.DEGREE)
        layers = [np.ascontiguousarray(links[:, k]) for k in range(links.shape[1])]
        graph = small_world.Graph(vectors.astype(np.float32), layers, pieces["start"][0].as_py())
        for at in range(0, len(block), BLOCK_ROWS):
            some = block.slice(at, BLOCK_ROWS)
            own, queries = some["vec_id"].to_numpy(), _unit(_matrix(some["embedding"]))
            row, point = search(graph, queries.astype(np.float32), cosine - SLACK)
            keep = own[row] != ids[point]
            row, point = row[keep], point[keep]
            sure = _confirmed(queries, vectors, row, point, cosine)
            left, right = own[row[sure]], ids[point[sure]]
            pairs.append(pa.table({"a": np.minimum(left, right), "b": np.maximum(left, right)}))
    return pa.concat_tables(pairs)


def near_embeddings(embeddings: DataFrame, *, cosine: float = 0.95) -> DataFrame:
    """Link the vectors (vec_id, embedding) whose cosine is at least ``cosine``.

    Returns vec_id, n_links (other rows linked directly), component_id (least
    vec_id reachable) and kept (vec_id = component_id), a row for each input
    row with an id.  Vectors that are null, empty or zero, or that hold null,
    infinite or undefined numbers, link with nothing, as do vectors of
    different length.  Other columns are ignored.
    """
    folder = run_dir(embeddings.sparkSession, "near-embeddings")
    rows = saved(embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                 .where("vec_id IS NOT NULL"), f"{folder}/rows")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("embedding", lambda x: x != 0))
    classes = saved(usable.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                    .withColumn("dimension", F.size("embedding")), f"{folder}/classes")
    count = classes.count()
    shards = count // SHARD_ROWS + 1
    blocks = min(count // BLOCK_ROWS, max(count // SHARD_ROWS, VISITS // shards)) + 1
    place = F.xxhash64("vec_id")
    graphs = saved(classes.select("dimension", F.pmod(place, F.lit(shards)).alias("shard"), "vec_id", "embedding")
                   .repartition(4 * shards, "dimension", "shard")  # a given number, so that few large graphs aren't built by one task
                   .groupBy("dimension", "shard").applyInArrow(
        _build, "dimension int, shard long, piece int, ids binary, vectors binary, links binary, start int"),
        f"{folder}/graphs")
    visits = classes.select("dimension", F.explode(_numbers(shards)).alias("shard"),
                            F.pmod(F.shiftright(place, 20), F.lit(blocks)).alias("block"), "vec_id", "embedding")
    key = ["dimension", "shard", "block"]
    links = saved(graphs.withColumn("block", F.explode(_numbers(blocks)))
                  .groupBy(*key).cogroup(visits.groupBy(*key))
                  .applyInArrow(partial(_visit, cosine=cosine), "a long, b long").distinct(), f"{folder}/links")
    parts = components(links, f"{folder}/parts").select(F.col("node").alias("class"), "component")
    both = links.union(links.select("b", "a")).toDF("class", "other")
    copies = classes.select(F.col("vec_id").alias("other"), "copies")
    linked = both.join(copies, "other").groupBy("class").agg(F.sum("copies").alias("links"))
    known = (classes.select("embedding", F.col("vec_id").alias("class"), "copies")
             .join(linked, "class", "left").join(parts, "class", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "class").alias("component_id")))
    return (rows.join(known, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return near_embeddings(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
