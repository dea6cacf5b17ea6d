"""Word splitting and hashing over Arrow text columns, whole batches at a time.

A word is a run of bytes other than space and 0x09-0x0D.  Words and runs of
words are compared by 64-bit hashes: two given texts collide with a chance of
about 5e-20.  Every function works on slices of about a megabyte, so memory
does not grow with the batch, only with its longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.session import run_dir

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
END = 0  # the token after a text's last word
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly (the splitmix64 finaliser)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257))
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of BASE and of its inverse, kept for the longest slice so far."""

    up = powers(BASE, SLICE_BYTES + 1)
    down = powers(INVERSE, SLICE_BYTES + 1)

    @classmethod
    def reach(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if count > len(cls.up):
            cls.up, cls.down = powers(BASE, count), powers(INVERSE, count)
        return cls.up, cls.down


def span_hashes(codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of codes[begin:end] for every pair, equal for equal content."""
    up, down = _Powers.reach(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin])


class Words(NamedTuple):
    """Words of several texts: hashes, byte spans, and each text's first word."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, bytes and text offsets of consecutive slices; nulls are empty."""
    column = texts.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    content = column.buffers()[2]
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False,
                is_break: np.ndarray = IS_SPACE) -> Words:
    """The words of the texts that ``offsets`` cuts ``data`` into, by the bytes that end a word."""
    inside = ~is_break[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    begin = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    codes = (FOLDED_CODES if fold_case else BYTE_CODES)[data]
    return Words(span_hashes(codes, begin, end), begin, end, np.searchsorted(begin, offsets))


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text, first byte and last byte of every token; each text has one END."""
    words = split_words(data, offsets, fold_case=True)
    texts = np.arange(len(offsets) - 1)
    doc = np.concatenate([np.repeat(texts, np.diff(words.first)), texts])
    none = np.zeros(len(texts), np.int64)
    return (np.concatenate([words.hashes.view(np.int64), none + END]), doc,
            np.concatenate([words.begin, none]), np.concatenate([words.end, none]))


def spaced_words(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words in lower case, each after one space, with a last space; and where each word's space is."""
    lengths = words.end - words.begin
    heads = np.append(0, np.cumsum(lengths + 1))
    is_letter = np.ones(heads[-1] + 1, bool)
    is_letter[heads] = False
    out = np.full(len(is_letter), ord(" "), np.uint8)
    out[is_letter] = LOWER[data[~IS_SPACE[data]]]
    return out, heads[:-1]


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where a run of ``size`` words of one text starts, with the runs' hashes."""
    start = np.arange(len(words.hashes))
    last = np.repeat(words.first[1:], np.diff(words.first))
    start = start[start + size <= last]
    return start, span_hashes(words.hashes, start, start + size)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a shorter text is one shingle."""
    start, hashes = windows(words, size)
    cut = np.searchsorted(start, words.first)
    whole = span_hashes(words.hashes, words.first[:-1], words.first[1:])
    count = np.diff(words.first)
    return [np.unique(hashes[a:b]) if b > a else whole[i:i + 1] if count[i] else hashes[:0]
            for i, (a, b) in enumerate(zip(cut[:-1], cut[1:]))]


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write a table into the job's shared folder and read it back, which cuts its lineage.

    The shuffle files behind the table are freed as soon as it is written, so a
    job of several steps needs disk for its largest step only.
    """
    conf, key = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key, "false")
    conf.set(key, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(key, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def judging_every_row(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a stage that knows documents by their id also judge rows without one.

    Such rows get ids above all others for the time of the stage, and null again after it.
    """
    @wraps(stage)
    def judged(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        last, without = docs.agg(F.max("doc_id"), F.count_if(F.col("doc_id").isNull())).first()
        if not without:
            return stage(spark, docs, data_dir)
        last = -1 if last is None else last
        own = docs.where("doc_id IS NULL").withColumn("doc_id", F.lit(last).cast("long") + 1 + F.monotonically_increasing_id())
        own = saved(own, f"{run_dir(spark, 'rows-without-id')}/{stage.__name__}")
        left = stage(spark, docs.where("doc_id IS NOT NULL").unionByName(own), data_dir)
        return left.withColumn("doc_id", F.when(F.col("doc_id") <= last, F.col("doc_id")))
    return judged


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
