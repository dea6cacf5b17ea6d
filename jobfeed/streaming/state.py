"""Keyed state of a stream, kept as a table of changes that are merged at times.

Each micro-batch writes the rows of the keys that it touched.  Every tenth one
writes the merged rows of all keys instead, so a reader never needs more than the
last ten folders, and storage follows the number of keys, not of batches.  A
replayed batch finds all that it read the first time and overwrites its folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from jobfeed.sources.sinks import hadoop_fs

MERGE_EVERY = 10


class KeyedState:
    """State in ``folder``, whose rows ``merge`` brings down to one for each key."""

    def __init__(self, folder: str, merge: Callable[[DataFrame], DataFrame]):
        self.folder, self.merge, self.written = folder, merge, []

    def _batches(self, spark: SparkSession) -> list[int]:
        fs, path, _ = hadoop_fs(spark, self.folder)
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(name[len("batch="):]) for name in names if name.startswith("batch="))

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """One row for each key, as of the last batch or the one before ``before``; None without any."""
        batches = [b for b in self._batches(spark) if before is None or b < before]
        merged = max([b for b in batches if b % MERGE_EVERY == 0], default=0)
        paths = [f"{self.folder}/batch={b}" for b in batches if b >= merged]
        return self.merge(spark.read.parquet(*paths)) if paths else None

    def add(self, changes: DataFrame, batch: int, needed: Column | None = None) -> None:
        """Write the changed keys of a batch, and drop folders of this run that no replay can need.

        Of the keys known before, a merge keeps those that are ``needed``.
        """
        spark = changes.sparkSession
        if batch % MERGE_EVERY == 0:
            known = self.current(spark, before=batch)
            if known is not None:
                changes = self.merge((known if needed is None else known.where(needed)).unionByName(changes))
        changes.write.mode("overwrite").parquet(f"{self.folder}/batch={batch}")
        self.written.append(batch)
        if batch % MERGE_EVERY == 0:
            for old in [b for b in self.written if b < batch - MERGE_EVERY]:
                fs, path, _ = hadoop_fs(spark, f"{self.folder}/batch={old}")
                fs.delete(path, True)
                self.written.remove(old)
