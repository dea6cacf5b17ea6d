"""Ranked search: the best documents for every query text, as matrix products.

Queries times documents is a matrix product: one side holds each query's term
weights, the other what each term of a document adds.  Tasks multiply dense
tiles of both.  A tile of the vocabulary holds only terms of the queries, with
only those queries that use one of them.  All values are whole numbers, and a
tile is so narrow that its sums stay below 2**53, where float64 is exact; sums
over tiles are kept as 64-bit integers.  So scores, and with them ties, come
out the same whatever the tiles and partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobfeed.llm.benchmark_leaks import find_words
from jobfeed.llm.words import documents, saved, split_words, text_slices
from jobfeed.session import run_dir

# A term is a run of ASCII digits and letters and of all characters beyond ASCII.
IS_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
MOST_IMPACT = 10**6  # no term adds more than this times its weight
TILE_TERMS = 1024
TILE_SCORES = 1 << 19  # scores (queries times documents) that a task computes at once
PART_BYTES = 8 << 20  # query texts that are sent to the executors at once
SPREAD = 64  # groups in which a query's best documents are merged first


class Tile(NamedTuple):
    """Terms first to last of the vocabulary: the queries that use them, and each use's row, term and weight."""

    first: int
    last: int
    queries: np.ndarray
    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros((len(self.queries), self.last - self.first))
        out[self.row, self.term] = self.weight
        return out


def terms_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, term hashes and each text's first term, slice by slice."""
    for row, data, offsets in text_slices(texts):
        words = split_words(data, offsets, fold_case=True, is_break=IS_BREAK)
        yield row, words.hashes, words.first


def _met(hashes: np.ndarray, first: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, place among the wanted terms and count of every wanted term of each document."""
    at, place = find_words(hashes, wanted)
    doc = np.searchsorted(first, at, "right") - 1
    pair, count = np.unique(doc * len(wanted) + place, return_counts=True)
    return pair // len(wanted), pair % len(wanted), count


def _count(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents that hold each wanted term; at place -1 those with any term, at -2 all terms."""
    holding, filled, total = np.zeros(len(wanted), np.int64), 0, 0
    for batch in batches:
        for _, hashes, first in terms_of(batch.column("text")):
            holding += np.bincount(_met(hashes, first, wanted)[1], minlength=len(wanted))
            filled += np.count_nonzero(np.diff(first))
            total += len(hashes)
    met = np.flatnonzero(holding)
    yield pa.record_batch({"place": np.append(met, [-1, -2]), "n": np.append(holding[met], [filled, total])})


def best_rows(query: np.ndarray, doc_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best documents, equal scores by ascending id."""
    order = np.lexsort((doc_id, -score, query))
    query = query[order]
    return order[np.arange(len(order)) - np.searchsorted(query, query) < k]


def _search(batches: Iterator[pa.RecordBatch], wanted: np.ndarray, column: np.ndarray, tiles: list[Tile],
            ids: np.ndarray, filled: int, total: int, k: int, most: int) -> Iterator[pa.RecordBatch]:
    """The partition's k best documents of each query."""
    pool = [np.zeros(0, np.int64)] * 3  # query, document, score
    least = np.ones(len(ids), np.int64)  # a document below this is not among the query's k best
    step = max(most // len(ids), 1)
    for batch in batches:
        known = batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        doc_ids = batch.column("doc_id").fill_null(0).to_numpy()
        for row, hashes, first in terms_of(batch.column("text")):
            doc, place, count = _met(hashes, first, wanted)
            length = 50 + 50 * np.diff(first) * filled // total
            impact = 10**9 * count // (1000 * count + 20 * length[doc])
            term = column[place]
            for head in range(0, len(first) - 1, step):
                size = min(step, len(first) - 1 - head)
                own = slice(*np.searchsorted(doc, [head, head + size]))
                scores = np.zeros((len(ids), size), np.int64)
                for tile in tiles:
                    use = np.flatnonzero((term[own] >= tile.first) & (term[own] < tile.last)) + own.start
                    impacts = np.zeros((tile.last - tile.first, size))
                    impacts[term[use] - tile.first, doc[use] - head] = impact[use]
                    scores[tile.queries] += (tile.dense() @ impacts).astype(np.int64)
                query, at = np.nonzero((scores >= least[:, None]) & known[row + head:row + head + size])
                found = query, doc_ids[row + head + at], scores[query, at]
                pool = [np.concatenate(pair) for pair in zip(pool, found)]
                if len(pool[0]) > 2 * k * len(ids):
                    keep = best_rows(*pool, k)
                    pool = [values[keep] for values in pool]
                    full = np.bincount(pool[0], minlength=len(ids)) == k
                    least[full] = pool[2][np.searchsorted(pool[0], np.flatnonzero(full), "right") - 1]
    keep = best_rows(*pool, k)
    yield pa.record_batch({"item_id": ids[pool[0][keep]], "doc_id": pool[1][keep], "score": pool[2][keep]})


def vocabulary_tiles(query: np.ndarray, term: np.ndarray, weight: np.ndarray) -> list[Tile]:
    """Cut the vocabulary into tiles whose sums stay below 2**53."""
    width = int(max(min(TILE_TERMS, (2**53 - 1) // (MOST_IMPACT * max(weight.max(), 1))), 1))
    tiles = []
    for first in range(0, int(term.max()) + 1, width):
        use = np.flatnonzero((term >= first) & (term < first + width))
        queries, row = np.unique(query[use], return_inverse=True)
        tiles.append(Tile(first, min(first + width, int(term.max()) + 1), queries, row, term[use] - first, weight[use]))
    return tiles


def search(docs: DataFrame, queries: DataFrame, *, k: int = 50) -> DataFrame:
    """The k best documents (doc_id, text) for each query (item_id, text).

    Returns item_id, rank from 1, doc_id and score, for scores above 0 only;
    equal scores rank by ascending doc_id.  With N documents that hold a term,
    df of them this one, a query's term weighs ``floor(1000 ln((2N+2)/(2df+1)))``.
    A document adds ``10**9 tf div (1000 tf + 20 m)`` times that, where m is 50
    and another 50 times its length over the mean length.  Rows that share an
    item_id are one query with all their terms.  Rows that repeat a doc_id are
    documents of their own.  Documents without an id count in N and df but are
    not returned; null and empty texts hold no terms.  Only A-Z are folded to
    lower case.
    """
    spark, found = docs.sparkSession, None
    folder = run_dir(spark, "ranked-search")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    queries = queries.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    parts = int((queries.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // PART_BYTES) + 1
    for part in range(parts):
        own = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow().combine_chunks()
        ids, number = np.unique(own["item_id"].to_numpy(), return_inverse=True)
        pairs = [(np.repeat(number[row:row + len(first) - 1], np.diff(first)), hashes)
                 for chunk in own["text"].chunks for row, hashes, first in terms_of(chunk)]
        if not sum(len(hashes) for _, hashes in pairs):
            continue
        query, hashes = (np.concatenate(side) for side in zip(*pairs))
        wanted, place = np.unique(hashes, return_inverse=True)
        query, place = np.unique(np.stack([query, place]), axis=1)
        # Terms are numbered as the queries name them first, so later tiles need fewer queries.
        column = np.full(len(wanted), len(place))
        np.minimum.at(column, place, np.arange(len(place)))
        column = np.argsort(np.argsort(column))
        counts = docs.mapInArrow(partial(_count, wanted=wanted), "place long, n long").groupBy("place").agg(F.sum("n"))
        counts = dict(counts.toArrow().to_pandas().itertuples(index=False))
        filled, total = counts.get(-1, 0), counts.get(-2, 0)
        if not total:
            break
        weight = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * counts.get(i, 0) + 1)))
                           for i in range(len(wanted))])
        best = docs.mapInArrow(partial(
            _search, wanted=wanted, column=column, tiles=vocabulary_tiles(query, column[place], weight[place]), ids=ids,
            filled=filled, total=total, k=k, most=TILE_SCORES), "item_id long, doc_id long, score long")
        best = saved(best, f"{folder}/part-{part}")
        found = best if found is None else found.union(best)
    if found is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = [F.desc("score"), F.asc("doc_id")]
    group = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))
    for keys in (["item_id", group], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
