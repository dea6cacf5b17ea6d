"""From raw documents to training data, one stage after the other.

Each stage takes the session, the documents left so far and the folder of the
stored tables, and returns what it keeps: toxic documents go, one document of
each near-duplicate group stays, passages that earlier documents hold are cut,
documents with benchmark items go, and the rest is encoded into piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobfeed.llm.benchmark_leaks import without_leaks
from jobfeed.llm.near_duplicates import drop_near_duplicates
from jobfeed.llm.piece_encoding import to_pieces
from jobfeed.llm.repeated_passages import without_repeats
from jobfeed.llm.toxicity import without_toxic
from jobfeed.llm.words import documents, saved
from jobfeed.session import run_dir

STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated-passages", without_repeats),
    ("benchmark-leaks", without_leaks),
    ("piece-encoding", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written before the next stage reads it."""
    folder, docs = run_dir(spark, "corpus"), documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
