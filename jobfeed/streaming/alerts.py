"""Tell the owners of saved searches about new matching offers, once each."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.operators.extract import extract_offers
from jobfeed.operators.search import words, words_of
from jobfeed.operators.validate import accepted, validate_offers
from jobfeed.session import shared_dir
from jobfeed.streaming.state import KeyedState

SEARCHED = ["title", "location", "contractKind", "sector", "description"]
SCHEMA = "alert string, uid string, page_id long, title string, url string"


def matching_offers(offers: DataFrame, alerts: Iterable[str]) -> DataFrame:
    """(alert, uid, page_id, title, url) of each alert's first page that holds all its words, for each offer.

    The words may stand in different fields.  An alert without words matches nothing.
    """
    asked = [(alert, word, len(own)) for alert in dict.fromkeys(alerts) for own in [set(words_of(alert))] for word in own]
    asked = offers.sparkSession.createDataFrame(asked, "alert string, word string, needed int")
    told = offers.select("uid", "page_id", "title", "url", F.explode(F.array_distinct(words(F.concat_ws(" ", *SEARCHED)))).alias("word"))
    first = F.min(F.struct("page_id", "title", "url")).alias("first")
    return (told.join(asked, "word").groupBy("alert", "needed", "uid", "page_id", "title", "url").agg(F.count("*").alias("found"))
            .where("found = needed").groupBy("alert", "uid").agg(first).select("alert", "uid", "first.*"))


def _first_pages(rows: DataFrame) -> DataFrame:
    return rows.groupBy("alert", "uid").agg(F.min(F.struct("page_id", "title", "url")).alias("first")).select("alert", "uid", "first.*")


def stream_offer_alerts(pages: DataFrame, profiles: DataFrame, alerts: Iterable[str], out_dir: str, checkpoint: str,
                        available_now: bool = True):
    """Append new matches of the alerts to a table as pages arrive in the order of their ids.

    An offer is told once for each alert, also across restarts, however often
    its page is fetched again.  Returns the streaming query.
    """
    alerts, state = list(alerts), KeyedState(f"{out_dir}/told", _first_pages)
    shared_dir(pages.sparkSession)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        found = matching_offers(accepted(validate_offers(extract_offers(batch, profiles), profiles)), alerts)
        told = state.current(batch.sparkSession, before=batch_id)
        if told is not None:
            found = found.join(told, ["alert", "uid"], "left_anti")
        found = found.checkpoint()
        found.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")
        state.add(found, batch_id)

    writer = pages.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_offer_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(f"{out_dir}/alerts").select("alert", "uid", "page_id", "title", "url")
