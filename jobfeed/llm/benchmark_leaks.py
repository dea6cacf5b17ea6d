"""Benchmark leaks: test items found in training documents, edited copies too.

The rarest words of a test item are its seeds, so many that every copy which
scores high enough holds a few of them, whichever words were changed.  Documents
that hold these few seeds near each other are aligned with the item around them
by the Smith-Waterman recurrence over words, so copies with replaced, missing or
added words score nearly as high as exact ones.  Rarity is relative to the other
words of the item: an item that leaked into a large part of the corpus keeps its
seeds, however frequent that made them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.llm.words import documents, judging_every_row, saved, split_words, text_slices
from jobfeed.session import run_dir

MEETINGS = 3  # seeds of an item that a passage must hold
MATCH, MISMATCH, GAP = 2, 1, 1
PART_BYTES = 32 << 20  # test items that are sent to the executors at once


class Seeds(NamedTuple):
    """Sorted word hashes with the item and the place in the item where each stands."""

    words: np.ndarray
    item: np.ndarray
    at: np.ndarray


def find_words(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``hashes`` of values among the sorted ``wanted``, and the first place there."""
    low = np.uint64(0xFFFFF)
    seen = np.zeros(int(low) + 1, bool)
    seen[wanted & low] = True
    at = np.flatnonzero(seen[hashes & low])
    place = np.searchsorted(wanted, hashes[at])
    known = (place < len(wanted)) & (wanted[np.minimum(place, len(wanted) - 1)] == hashes[at])
    return at[known], place[known]


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each item with its passage, and the passage word where it ends."""
    def padded(rows: list[np.ndarray], fill: int) -> np.ndarray:
        out = np.full((len(rows), max(map(len, rows))), fill, np.uint64)
        for i, r in enumerate(rows):
            out[i, :len(r)] = r
        return out
    item, passage = padded(items, 0), padded(passages, 1)
    ramp = GAP * np.arange(item.shape[1], dtype=np.int32)
    score = np.zeros((len(items), item.shape[1] + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for j in range(passage.shape[1]):
        step = np.where(item == passage[:, j:j + 1], MATCH, -MISMATCH).astype(np.int32)
        fresh = np.maximum(np.maximum(score[:, :-1] + step, score[:, 1:] - GAP), 0)
        score[:, 1:] = np.maximum.accumulate(fresh + ramp, axis=1) - ramp  # gaps along the item
        top = score.max(axis=1)
        end[top > best] = j
        best = np.maximum(best, top)
    return best, end


def _count(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in the partition."""
    total = np.zeros(len(wanted), np.int64)
    for batch in batches:
        for _, data, offsets in text_slices(batch.column("text")):
            words = split_words(data, offsets, fold_case=True)
            total += np.bincount(find_words(words.hashes, wanted)[1], minlength=len(wanted))
    met = np.flatnonzero(total)
    yield pa.record_batch({"place": met, "n": total[met]})


def _leaks(batches: Iterator[pa.RecordBatch], seeds: Seeds, ids: np.ndarray, items: list[np.ndarray],
           share: float) -> Iterator[pa.RecordBatch]:
    lengths = np.array([len(i) for i in items])
    # An alignment with more gaps than this can't reach the share.
    reach = np.floor(MATCH * lengths * (1 - share) / GAP + 1e-9).astype(np.int64)
    meetings = needed_words(lengths, share)[1]
    for batch in batches:
        docs = batch.column("doc_id").to_numpy()
        for row, data, offsets in text_slices(batch.column("text")):
            words = split_words(data, offsets, fold_case=True)
            at, place = find_words(words.hashes, seeds.words)
            if not len(at):
                continue
            copies = np.searchsorted(seeds.words, seeds.words[place], "right") - place
            at = np.repeat(at, copies)
            place = np.repeat(place, copies) + np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
            doc = np.searchsorted(words.first, at, "right") - 1
            item, origin = seeds.item[place], at - seeds.at[place]
            order = np.lexsort((origin, item, doc))
            doc, item, origin, inner = doc[order], item[order], origin[order], seeds.at[place[order]]
            # Seeds of one item that point to about the same place make one passage.
            fresh = np.ones(len(doc), bool)
            fresh[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(origin) > reach[item[1:]])
            first = np.flatnonzero(fresh)
            last = np.append(first[1:], len(doc)) - 1
            longest = lengths.max()
            met = np.bincount(np.unique((np.cumsum(fresh) - 1) * longest + inner) // longest, minlength=len(first))
            enough = met >= meetings[item[first]]
            first, last = first[enough], last[enough]
            doc, item = doc[first], item[first]
            begin = np.maximum(origin[first] - reach[item], words.first[doc])
            stop = np.minimum(origin[last] + lengths[item] + reach[item], words.first[doc + 1])
            order = np.argsort(stop - begin)
            for head in range(0, len(order), 512):
                some = order[head:head + 512]
                wanted = [items[i] for i in item[some]]
                passages = [words.hashes[a:b] for a, b in zip(begin[some], stop[some])]
                score, end = align(wanted, passages)
                full = score / (MATCH * lengths[item[some]])
                hit = np.flatnonzero(full >= share)
                if not len(hit):
                    continue
                _, back = align([wanted[i][::-1] for i in hit], [passages[i][:end[i] + 1][::-1] for i in hit])
                some, end = some[hit], end[hit]
                offset = begin[some] - words.first[doc[some]]
                yield pa.record_batch({"doc_id": docs[row + doc[some]], "item_id": ids[item[some]], "score": full[hit],
                                       "start": offset + end - back, "stop": offset + end + 1})


def needed_words(lengths: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """How many words of an item are seeds, and how many of them any passage that reaches the share holds.

    The share takes at least that part of the item's words unchanged, so of
    all words but that part, and ``k`` more, at least ``k`` are unchanged.
    """
    unchanged = np.clip(np.ceil(lengths * share - 1e-9), 1, np.maximum(lengths, 1)).astype(np.int64)
    meetings = np.minimum(unchanged, MEETINGS)
    return lengths - unchanged + meetings, meetings


def rare_seeds(items: list[np.ndarray], words: np.ndarray, frequency: np.ndarray, share: float,
               least_words: int) -> Seeds:
    """The rarest words of each item, as many as it takes to meet every passage that reaches the share."""
    lengths = np.array([len(i) for i in items])
    item = np.repeat(np.arange(len(items)), lengths)
    at = np.arange(len(item)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    hashes = np.concatenate(items)
    order = np.lexsort((frequency[np.searchsorted(words, hashes)], item))
    keep = order[(at < needed_words(lengths, share)[0][item]) & (lengths[item] >= least_words)]
    keep = keep[np.argsort(hashes[keep], kind="stable")]
    return Seeds(hashes[keep], item[keep], at[keep])


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, share: float = 0.5, least_words: int = 3) -> DataFrame:
    """Test items (item_id, text) that documents (doc_id, text) hold, whole or edited.

    Returns doc_id, item_id, score and the words [start, stop) of the document:
    the best alignment of each pair that reaches ``share`` of the score of an
    exact copy, wherever its words were changed.  Items of fewer than
    ``least_words`` words, null texts and rows without an id match nothing;
    rows that repeat an id count as one document, with its best alignment.
    Test items reach the executors in parts of a bounded size, each compared
    with all documents.  Only A-Z are folded to lower case.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "benchmark-leaks")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts, found = int(size // PART_BYTES) + 1, None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow().combine_chunks()
        ids, hashes = own["item_id"].to_numpy(), []
        for chunk in own["text"].chunks:
            for _, data, offsets in text_slices(chunk):
                words = split_words(data, offsets, fold_case=True)
                hashes += np.split(words.hashes, words.first[1:-1])
        if max(map(len, hashes), default=0) < max(least_words, 1):
            continue
        distinct = np.unique(np.concatenate(hashes))
        counts = (docs.mapInArrow(partial(_count, wanted=distinct), "place long, n long")
                  .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
        frequency = np.zeros(len(distinct), np.int64)
        frequency[counts["place"].to_numpy()] = counts["n"].to_numpy()
        seeds = rare_seeds(hashes, distinct, frequency, share, least_words)
        leaks = saved(docs.mapInArrow(partial(_leaks, seeds=seeds, ids=ids, items=hashes, share=share),
                                      "doc_id long, item_id long, score double, start long, stop long"),
                      f"{folder}/part-{part}")
        found = leaks if found is None else found.union(leaks)
    if found is None:
        return spark.createDataFrame([], "doc_id long, item_id long, score double, start long, stop long")
    best = F.max(F.struct("score", (-F.col("start")).alias("before"), "stop")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.score", (-F.col("best.before")).alias("start"), "best.stop")


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test item of the benchmark found in the documents."""
    return find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


@judging_every_row
def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no test item."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
