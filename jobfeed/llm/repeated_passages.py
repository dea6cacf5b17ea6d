"""Repeated passages: words of documents that earlier documents hold in the same order.

Each document is parsed greedily into factors, the longest passages that stand
word for word in the index of reference blocks.  A factor of at least ``run``
words from a document with a smaller doc_id is a repeat.  Where a factor ends,
the next one may start before that end, so that runs of words across a
boundary are found too.

Reference blocks are cut by content: each run of ``run`` words picks its least
5-gram as anchor, and neighbouring runs with the same anchor form a block.
Equal runs have equal anchors wherever they stand, so only blocks whose anchor
occurs in several documents are indexed, each at its place in the document with
the least doc_id.  A text meets the index block by block; where copied text
begins or ends, blocks with one anchor differ, and their runs are looked up one
by one.  Matches that go on in the same source are joined before the parse, so
factors are as long as the index holds their words in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.llm.words import (Words, documents, judging_every_row, saved, span_hashes, split_words, text_slices,
                               windows)
from jobfeed.session import run_dir

GRAM = 5


def run_anchors(words: Words, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and anchor of every run of ``run`` words within one text."""
    start, hashes = windows(words, run)
    if not len(start):
        return start, hashes, hashes
    at = np.arange(len(words.hashes) - GRAM + 1)
    least, width, need = span_hashes(words.hashes, at, at + GRAM), 1, run - GRAM + 1
    while width < need:
        step = min(width, need - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return start, hashes, least[start]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Positions where any of the columns differs from the row before."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(differs)


def _anchors(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for row, data, offsets in text_slices(batch.column("text")):
            words = split_words(data, offsets)
            start, _, anchor = run_anchors(words, run)
            doc = ids[row + np.searchsorted(words.first, start, "right") - 1]
            first = _changes(anchor, doc)
            yield pa.record_batch({"anchor": anchor[first].view(np.int64), "doc_id": doc[first]})


def _blocks(batches: Iterator[pa.RecordBatch], run: int) -> Iterator[pa.RecordBatch]:
    """The blocks of each document whose anchor is listed in its ``anchors``."""
    for batch in batches:
        ids, anchors = batch.column("doc_id").to_numpy(), batch.column("anchors")
        for row, data, offsets in text_slices(batch.column("text")):
            words = split_words(data, offsets)
            start, hashes, anchor = run_anchors(words, run)
            if not len(start):
                continue
            text = np.searchsorted(words.first, start, "right") - 1
            first = _changes(anchor, text)
            last = np.append(first[1:], len(start))
            listed = np.zeros(len(first), bool)
            cut = np.searchsorted(text[first], np.arange(len(offsets)))
            for i in range(len(offsets) - 1):
                own = slice(cut[i], cut[i + 1])
                wanted = anchors[row + i].values.to_numpy().view(np.uint64)
                listed[own] = np.isin(anchor[first[own]], wanted)
            first, last = first[listed], last[listed]
            length = last - first
            inner = np.repeat(first - np.append(0, np.cumsum(length)[:-1]), length) + np.arange(length.sum())
            yield pa.record_batch({
                "anchor": anchor[first].view(np.int64),
                "block": span_hashes(words.hashes, start[first], start[last - 1] + run).view(np.int64),
                "doc_id": ids[row + text[first]],
                "start": (start[first] - words.first[text[first]]).astype(np.int32),
                "length": length.astype(np.int32),
                "runs": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()),
                                                 pa.array(hashes[inner].view(np.int64)))})


class Matches(NamedTuple):
    """Words [start, end) of a document that a source holds from word ``origin`` on."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    source: np.ndarray
    origin: np.ndarray

    def take(self, rows: np.ndarray) -> Matches:
        return Matches(*(column[rows] for column in self))


def join_matches(matches: Matches) -> Matches:
    """Join the matches of a document that touch or overlap at the same distance from one source."""
    shift = matches.start - matches.origin
    order = np.lexsort((matches.start, shift, matches.source, matches.doc))
    matches, shift = matches.take(order), shift[order]
    group = np.zeros(len(order), np.int64)
    group[_changes(matches.doc, matches.source, shift)] = 1
    group = np.cumsum(group) << 32  # keeps the positions of different groups apart
    reach = np.maximum.accumulate(group + matches.end)
    fresh = np.ones(len(order), bool)
    fresh[1:] = (group + matches.start)[1:] > reach[:-1]
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(order)) - 1
    return matches.take(first)._replace(end=(reach - group)[last])


def parse(matches: Matches) -> Matches:
    """Factor documents greedily: from each position on, the match that reaches furthest, else the next match."""
    if not len(matches.doc):
        return matches
    matches = join_matches(matches)
    begin, end = (matches.doc << 32) + matches.start, (matches.doc << 32) + matches.end
    order = np.lexsort((end, begin))
    matches, begin, end = matches.take(order), begin[order], end[order]
    reach = np.maximum.accumulate(end)
    furthest = np.maximum.accumulate(np.where(end == reach, np.arange(len(end)), 0))
    last = np.searchsorted(begin, reach, "right") - 1  # the last match that starts before or at the end reached
    across = reach[last] > reach
    behind = np.append(begin, begin[-1] + 1)[last + 1]
    follow = np.where(across, last, np.where(last + 1 < len(begin), np.searchsorted(begin, behind, "right") - 1, -1)).tolist()
    chosen = [int(np.searchsorted(begin, begin[0], "right")) - 1]
    while (after := follow[chosen[-1]]) >= 0:
        chosen.append(after)
    start = begin[chosen]
    start[1:] = np.where(across[chosen[:-1]], reach[chosen[:-1]], start[1:])
    factors = matches.take(furthest[chosen])
    start -= factors.doc << 32
    return factors._replace(start=start, origin=factors.origin + start - factors.start)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = batch.column("matches")
        rows = found.flatten()
        doc = np.repeat(np.arange(len(found)), found.value_lengths().to_numpy())
        factors = parse(Matches(doc, *(rows.field(c).to_numpy().astype(np.int64)
                                       for c in ("start", "end", "source", "origin"))))
        cut = np.searchsorted(factors.doc, np.arange(len(found) + 1))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "factors": pa.ListArray.from_arrays(
            pa.array(cut, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(factors.start, pa.int32()), pa.array(factors.end - factors.start, pa.int32()),
                 pa.array(factors.source), pa.array(factors.origin, pa.int32())],
                ["start", "length", "source_id", "source_start"]))})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the words of factors out of the texts, each with the white space after it."""
    for batch in batches:
        factors = batch.column("factors")
        for row, data, offsets in text_slices(batch.column("text")):
            words = split_words(data, offsets)
            depth = np.zeros(len(words.hashes) + 1, np.int64)
            for i in range(len(offsets) - 1):
                if (found := factors[row + i].values) is not None and len(found):
                    start = words.first[i] + found.field("start").to_numpy()
                    np.add.at(depth, start, 1)
                    np.add.at(depth, start + found.field("length").to_numpy(), -1)
            removed = np.cumsum(depth[:-1]) > 0
            follow = np.append(words.begin[1:], len(data))  # white space up to the next word of the same text
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
            follow = np.minimum(follow, offsets[1:][text])
            edge = np.zeros(len(data) + 1, np.int64)
            np.add.at(edge, words.begin[removed], 1)
            np.add.at(edge, follow[removed], -1)
            keep = np.cumsum(edge[:-1]) == 0
            size = np.append(0, np.cumsum(keep))[offsets]
            removed_before = np.append(0, np.cumsum(removed))[words.first]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(row, len(offsets) - 1),
                "text": pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(size.astype(np.int64)),
                                                         pa.py_buffer(data[keep])).cast(pa.string()),
                "n_words": np.diff(words.first), "n_removed": np.diff(removed_before)})


def find_matches(docs: DataFrame, run: int, folder: str) -> DataFrame:
    """(doc_id, start, end, source, origin): words of a document that an earlier one, ``source``, holds at ``origin``."""
    anchors = docs.mapInArrow(partial(_anchors, run=run), "anchor long, doc_id long")
    shared = saved(anchors.groupBy("anchor").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
                   .where("lo < hi").select("anchor"), f"{folder}/anchors")
    listed = saved(anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")),
                   f"{folder}/documents")
    blocks = saved(docs.join(listed, "doc_id").mapInArrow(
        partial(_blocks, run=run),
        "anchor long, block long, doc_id long, start int, length int, runs array<long>"), f"{folder}/blocks")
    first_place = F.min("doc_id").alias("source"), F.min_by("start", "doc_id").alias("origin")
    index = saved(blocks.groupBy("anchor", "block").agg(*first_place), f"{folder}/index")
    whole = (blocks.select("block", "doc_id", "start", "length").join(index.drop("anchor"), "block")
             .where("doc_id > source"))
    edges = index.groupBy("anchor").agg(F.min("block").alias("lo"), F.max("block").alias("hi")).where("lo < hi")
    firsts = index.join(edges.select("anchor"), "anchor").select("block", F.col("source").alias("doc_id"))
    runs = saved(blocks.join(firsts, ["block", "doc_id"])
                 .select("doc_id", "start", F.posexplode("runs").alias("at", "run"))
                 .select("doc_id", (F.col("start") + F.col("at")).alias("start"), "run"), f"{folder}/runs")
    known = runs.groupBy("run").agg(*first_place, F.max("doc_id").alias("hi")).where("source < hi").drop("hi")
    single = runs.join(known, "run").where("doc_id > source").withColumn("length", F.lit(1))
    columns = "doc_id", "start", (F.col("start") + F.col("length") + (run - 1)).alias("end"), "source", "origin"
    return whole.select(*columns).union(single.select(*columns))


def _factors(docs: DataFrame, run: int) -> DataFrame:
    folder = run_dir(docs.sparkSession, "repeated-passages")
    matches = find_matches(docs, run, folder).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end", "source", "origin")).alias("matches"))
    return saved(matches.mapInArrow(_parse, "doc_id long, factors array<struct<start: int, length: int, "
                                            "source_id: long, source_start: int>>"), f"{folder}/factors")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")


def repeated_factors(docs: DataFrame, *, run: int = 13) -> DataFrame:
    """Where each text (doc_id, text) repeats earlier documents, and which.

    Returns doc_id, start and length in words, source_id and source_start: the
    same words stand in document source_id from word source_start on.  Factors
    of one document don't overlap; one that is shorter than ``run`` words goes
    on from a match that begins in the factor before it.  Rows without an id
    are left out, null and short texts have no factors, and rows that repeat an
    id count as one document and must repeat its text.
    """
    return _factors(_texts(docs), run).select("doc_id", F.inline("factors"))


def cut_repeats(docs: DataFrame, *, run: int = 13) -> DataFrame:
    """Remove from each text (doc_id, text) the runs of ``run`` words that an earlier document holds too.

    Returns doc_id, text (what is left, otherwise unchanged), n_words and
    n_removed, a row for each input row with an id.  Every run is judged on
    the input.  Null texts come back empty; words repeated within one document
    only, and texts shorter than a run, stay.  Rows that repeat an id count as
    one document and must repeat its text.  Other columns are ignored.
    """
    docs = _texts(docs)
    return docs.join(_factors(docs, run), "doc_id", "left").mapInArrow(
        _cut, "doc_id long, text string, n_words long, n_removed long")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document as repeats, and a digest of the words that stay."""
    spaced = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    return cut_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(spaced, 256).alias("kept_sha256"))


@judging_every_row
def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with repeated passages cut out of their texts, a row for each; those without an id come last."""
    cut = (cut_repeats(docs).where("n_removed > 0").dropDuplicates(["doc_id"])
           .select("doc_id", F.col("text").alias("left_text")))
    changed = F.col("left_text").isNotNull()
    return docs.join(cut, "doc_id", "left").select(*(
        F.when(changed, F.col("left_text")).otherwise(F.col("text")).alias(c) if c == "text" else
        F.when(changed, F.length("left_text").cast("long")).otherwise(F.col(c)).alias(c) if c == "n_chars" else
        F.col(c) for c in docs.columns))
