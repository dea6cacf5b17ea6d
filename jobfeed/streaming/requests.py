"""Emit each distinct request once per horizon over the request stream.

A request is known by its method, canonical url and body.  Its first discovery
starts an episode, and so does each first discovery more than ``horizon`` after the
start of the last episode.  In a micro-batch that spans several episodes of a
request, every discovery points to the first one beyond its horizon, and the starts
are those that the pointers lead to.  The pointers are found in slices of time, so a
request discovered a huge number of times is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobfeed.functions.urls import canonical_url
from jobfeed.operators.reach import least_depths
from jobfeed.schema import CRAWL_REQUESTS
from jobfeed.session import shared_dir
from jobfeed.streaming.state import KeyedState

COLUMNS = ["request_key", "provider", "method", "url", "body", "discovered_at"]
SLICES = 64  # slices of time in a horizon


def next_beyond(times: DataFrame, horizon: int) -> DataFrame:
    """For each (request, at) the first time of that request more than ``horizon`` later, as ``after``.

    That is either the first later one in the slice a horizon ahead, or the
    first in any slice beyond.
    """
    width = max(horizon // SLICES, 1)
    # A time looks from where its horizon ends, in the slice which that falls in.
    rows = times.select("request", F.col("at").alias("place"), F.col("at").alias("time"), F.lit(None).cast("long").alias("asks")).union(
        times.select("request", F.col("at") + horizon, F.lit(None).cast("long"), "at"))
    rows = rows.withColumn("slice", F.floor(F.col("place") / width))
    later = Window.partitionBy("request", "slice").orderBy(F.desc("place"), F.desc_nulls_last("asks")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    near = rows.withColumn("near", F.min("time").over(later)).where("asks IS NOT NULL")
    slices = rows.groupBy("request", "slice").agg(F.min("time").alias("first"))
    beyond = Window.partitionBy("request").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("far", F.min("first").over(beyond)).drop("first")
    return near.join(slices, ["request", "slice"]).select(
        "request", F.col("asks").alias("at"), F.coalesce("near", "far").alias("after")).where("after IS NOT NULL")


def episode_starts(times: DataFrame, horizon: int) -> DataFrame:
    """The (request, at) that start an episode, when each request's first time does."""
    first = times.groupBy("request").agg(F.min("at").alias("at"))
    rest = times.join(first.select("request", F.col("at").alias("first")), "request").where(F.col("at") > F.col("first") + horizon)
    rest = rest.select("request", "at").checkpoint()
    if rest.isEmpty():
        return first
    node = lambda at: F.struct("request", F.col(at).alias("at"))
    second = rest.groupBy("request").agg(F.min("at").alias("at"))
    links = next_beyond(rest, horizon).select(node("at").alias("src"), node("after").alias("dst"))
    reached = least_depths(second.select(node("at").alias("node"), F.lit(0).alias("label")), links)
    return first.union(reached.select("node.request", "node.at"))


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("request").agg(F.max("started").alias("started"), F.max("seen").alias("seen"))


def stream_new_requests(requests: DataFrame, out_dir: str, checkpoint: str,
                        horizon: dt.timedelta = dt.timedelta(days=7), available_now: bool = True):
    """Write the requests that start an episode, as the stream of discoveries arrives.

    Of the discoveries at a start, the one with the smallest request key is
    written.  Discoveries that come more than ``horizon`` after newer ones are
    dropped, as are those without a time.  Returns the streaming query.
    """
    length = round(horizon.total_seconds() * 1e6)
    state = KeyedState(f"{out_dir}/state", _latest)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        known = state.current(batch.sparkSession, before=batch_id)
        newest = known and known.agg(F.max("seen")).first()[0]
        own = F.concat_ws("\n", "method", canonical_url(F.col("url")), F.coalesce("body", F.lit("")))
        times = batch.withColumns({"request": own, "at": F.unix_micros("discovered_at")}).where("at IS NOT NULL")
        if newest is not None:
            times = times.where(F.col("at") >= newest - length)
        times = times.groupBy("request", "at").agg(F.min(F.struct(*COLUMNS)).alias("row")).checkpoint()
        fresh = times.select("request", "at")
        if known is not None:
            fresh = fresh.join(known, "request", "left").where(F.col("started").isNull() | (F.col("at") > F.col("started") + length))
        starts = episode_starts(fresh.select("request", "at").checkpoint(), length).checkpoint()
        times.join(starts, ["request", "at"]).select("row.*") \
            .write.mode("overwrite").parquet(f"{out_dir}/requests/batch={batch_id}")
        started = starts.select("request", F.col("at").alias("started"), F.lit(None).cast("long").alias("seen"))
        seen = times.select("request", F.lit(None).cast("long").alias("started"), F.col("at").alias("seen"))
        # Older starts can't hold back any discovery that is still accepted.
        needed = None if newest is None else F.col("started") >= newest - 2 * length
        state.add(_latest(started.union(seen)), batch_id, needed)

    shared_dir(requests.sparkSession)
    writer = requests.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_new_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType([CRAWL_REQUESTS[name] for name in COLUMNS])
    return spark.read.schema(schema).parquet(f"{out_dir}/requests").select(*COLUMNS)
