"""Toxicity scores from bags of subwords.

Each word gives its character n-grams, so an unseen misspelling shares most of
its vectors with the word it hides.  The n-gram vectors of a text are averaged,
frequent n-grams counting less, and a linear softmax over the average gives
the score.  Vectors and softmax are trained together on a bounded sample of
labelled texts; scoring then needs two numbers for each n-gram only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.llm.words import documents, spaced_words, split_words, text_slices

BUCKET_BITS = 20
SIZES = (3, 4, 5)
COMMON = 1e-4  # n-grams of this relative frequency count half in the average
FEWEST = 10  # training texts that must hold an n-gram for it to count, or a hundredth of them if that is less
SCALE = 100.0  # of the averages, so that one n-gram among hundreds can turn a text


class Scorer(NamedTuple):
    """Logit of a text: bias plus the sum of ``pull`` over the sum of ``weight`` of its n-grams."""

    pull: np.ndarray
    weight: np.ndarray
    bias: float


def gram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket of every n-gram, and where each text's n-grams begin.

    N-grams run over the word and the spaces around it, and stay within a word.
    """
    words = split_words(data, offsets, fold_case=True)
    letters, heads = spaced_words(data, words)
    cuts = np.append(heads, len(letters) - 1)
    rest = np.repeat(cuts[1:] + 1, np.diff(cuts)) - np.arange(len(letters) - 1)
    texts = cuts[words.first]
    code = letters.astype(np.uint32) + np.uint32(1)
    gram = code.copy()
    for size in range(2, max(SIZES) + 1):
        gram = gram[:-1] * np.uint32(0x01000193) + code[size - 1:] if len(gram) > 1 else gram[:0]
        if size in SIZES:
            inside = rest[:len(gram)] >= size
            bucket = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            start = np.append(0, np.cumsum(inside))[np.minimum(texts, len(gram))]
            yield bucket[inside], start


def train(texts: pa.Array, labels: np.ndarray, *, size: int = 4, epochs: int = 12, rate: float = 1.0,
          seed: int = 1) -> Scorer:
    """Learn n-gram vectors and the softmax over their average, by gradient steps over batches of texts.

    Steps are scaled by the steepest slope met, not for each n-gram apart, so
    that n-grams of a few texts only, which are noise, barely move.
    """
    buckets, counts, text = [], [], []
    for row, data, offsets in text_slices(texts):
        keys = [np.repeat(np.arange(len(offsets) - 1), np.diff(start)).astype(np.int64) << BUCKET_BITS | bucket
                for bucket, start in gram_buckets(data, offsets)]
        key, n = np.unique(np.concatenate(keys), return_counts=True)
        buckets.append((key & ((1 << BUCKET_BITS) - 1)).astype(np.int32))
        counts.append(n.astype(np.float32))
        text.append(((key >> BUCKET_BITS) + row).astype(np.int32))
    bucket, count, text = map(np.concatenate, (buckets, counts, text))
    del buckets, counts
    frequency = np.bincount(bucket, count, 1 << BUCKET_BITS) / max(count.sum(), 1)
    weight = (COMMON / (COMMON + frequency)).astype(np.float32)
    weight[np.bincount(bucket, minlength=1 << BUCKET_BITS) < min(FEWEST, len(texts) / 100)] = 0
    share = count * weight[bucket]
    share *= (SCALE / np.maximum(np.bincount(text, share, len(texts)), 1e-9)).astype(np.float32)[text]

    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (size, 1 << BUCKET_BITS)).astype(np.float32)
    softmax, bias = random.normal(0, 1, size).astype(np.float32), np.float32(0)
    moved, turned, shifted = 0.0, np.full(size, 1e-8), 1e-8
    cut = np.searchsorted(text, np.arange(len(texts) + 1))
    batches = [(i, min(i + 256, len(texts))) for i in range(0, len(texts), 256)]
    for _ in range(epochs):
        for k in random.permutation(len(batches)):
            first, last = batches[k]
            own = slice(cut[first], cut[last])
            b, s, t = bucket[own], share[own], text[own] - first
            starts = np.flatnonzero(np.diff(t, prepend=-1))
            mean = np.zeros((size, last - first), np.float32)
            if len(t):
                mean[:, t[starts]] = [np.add.reduceat(s * v[b], starts) for v in vectors]
            error = 1 / (1 + np.exp(-np.clip(softmax @ mean + bias, -30, 30))) - labels[first:last]
            slope = np.bincount(b, s * error[t], 1 << BUCKET_BITS).astype(np.float32)
            moved = max(moved, float(np.abs(slope).max()), 1e-8)
            turn = mean @ error / len(error)
            turned += turn ** 2
            shifted += error.mean() ** 2
            vectors -= rate * softmax[:, None] * (slope / moved)
            softmax = (softmax - 0.1 * rate * turn / np.sqrt(turned)).astype(np.float32)
            bias -= 0.1 * rate * error.mean() / np.sqrt(shifted)
    return Scorer(SCALE * (softmax @ vectors) * weight, weight, float(bias))


def score_texts(texts: pa.Array, scorer: Scorer) -> np.ndarray:
    """The toxicity of every text, between 0 and 1; texts without words get the bias alone."""
    parts = [np.zeros(0)]
    for _, data, offsets in text_slices(texts):
        pull, weight = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for bucket, start in gram_buckets(data, offsets):
            for total, table in ((pull, scorer.pull), (weight, scorer.weight)):
                running = np.append(0, np.cumsum(table[bucket], dtype=np.float64))
                total += np.diff(running[start])
        logit = scorer.bias + pull / np.maximum(weight, 1e-9)
        parts.append(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
    return np.concatenate(parts)


def _scores(batches: Iterator[pa.RecordBatch], scorer: Scorer) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": score_texts(batch.column("text"), scorer)})


def learn(docs: DataFrame, labels: DataFrame, *, max_texts: int = 2500) -> Scorer:
    """Train on at most ``max_texts`` labelled documents, taken by the least hash of their id.

    ``labels`` has doc_id and toxic (0 or 1).  Rows with a null id or label
    teach nothing, and those that repeat an id teach once; without any label
    every score is 0.5.
    """
    known = (labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("double")).na.drop()
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    sample = docs.select(F.col("doc_id").cast("long"), "text").join(known, "doc_id").dropDuplicates(["doc_id"]).select("text", "toxic").toArrow()
    if not len(sample):
        return Scorer(np.zeros(1 << BUCKET_BITS), np.ones(1 << BUCKET_BITS), 0.0)
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def toxicity(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """(doc_id, score) for every row (doc_id, text), repeated ones too; null texts count as empty."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_scores, scorer=scorer), "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, decided by its id alone."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels."""
    docs = documents(spark, data_dir)
    scorer = learn(docs, read_labels(spark, data_dir).where(~held_out()))
    return toxicity(docs, scorer).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose toxicity is below 0.5, scored and filtered in one pass; rows need no id."""
    scorer = learn(docs, read_labels(spark, data_dir).where(~held_out()))

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(score_texts(text, scorer))
    return docs.where(score("text") < 0.5)
