"""Sign form requests with the token that their site's landing page gave last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobfeed.functions.text import ustrip
from jobfeed.functions.xpaths import xstr
from jobfeed.operators.parse import parse_pages, spread_for_parsing

TOKEN_PATH = "//meta[@name='csrf-token']/@content"
SLICE_SECONDS = 3600


def _slice(at: Column) -> Column:
    return F.floor(F.unix_micros(at) / (SLICE_SECONDS * 1_000_000))


def latest_before(asked: DataFrame, given: DataFrame, key: str) -> DataFrame:
    """Add to each asked row the newest given ``value`` of its key at or before its time ``at``.

    ``value`` is null where there is none; of several given at one time the
    largest counts.  Rows of a key are compared within an hour at a time, and
    hours are linked by their last values alone, so a key that has most of the
    rows is spread over many tasks.
    """
    given = given.where(F.col("at").isNotNull()).groupBy(key, "at").agg(F.max("value").alias("value"))
    # Within an hour, given rows come before asked ones of the same time.
    rows = given.select(key, "at", "value", F.lit(None).cast(asked.select(F.struct("*")).schema[0].dataType).alias("row")).union(
        asked.select(key, "at", F.lit(None), F.struct("*")))
    rows = rows.withColumns({"slice": _slice(F.col("at")), "near": F.last("value", ignorenulls=True).over(
        Window.partitionBy(key, _slice(F.col("at"))).orderBy("at", F.col("row").isNotNull()))})
    before = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(key, "slice").agg(F.max_by("value", F.when(F.col("value").isNotNull(), F.col("at"))).alias("last"))
    slices = slices.withColumn("far", F.last("last", ignorenulls=True).over(before)).drop("last")
    own = rows.where("row IS NOT NULL").alias("a").join(
        slices.alias("b"), F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")) & F.col("a.slice").eqNullSafe(F.col("b.slice")))
    return own.select("row.*", F.coalesce("near", "far").alias("value"))


def page_tokens(landings: DataFrame, path: str = TOKEN_PATH) -> DataFrame:
    """Each landing page's provider, time and token, without white space at its ends; pages without one are left out."""
    docs = parse_pages(spread_for_parsing(landings.where("html IS NOT NULL").select("provider", "fetched_at", "html"), "provider"))
    return docs.select("provider", "fetched_at", ustrip(xstr(F.col("xml"), path)).alias("token")).where("token != ''")


def sign_requests(requests: DataFrame, landings: DataFrame, *, field: str = "_token", path: str = TOKEN_PATH) -> DataFrame:
    """Put the token that was valid at each request's discovery before its form fields.

    Returns request_key, provider, url, token, token_at (when its page was
    fetched) and body.  Requests from before the first landing page keep their
    body and have no token.  Rows that repeat a request key count once.
    """
    given = page_tokens(landings, path).select("provider", F.col("fetched_at").alias("at"), F.struct(
        F.col("fetched_at").alias("token_at"), "token").alias("value"))
    asked = requests.groupBy("request_key").agg(F.min(F.struct(
        F.col("discovered_at").alias("at"), "provider", "url", "body")).alias("r")).select("request_key", "r.*")
    signed = latest_before(asked, given, "provider")
    rest = F.when(F.col("body") != "", F.concat(F.lit("&"), F.col("body"))).otherwise("")
    body = F.concat(F.lit(field + "="), F.url_encode("value.token"), F.coalesce(rest, F.lit("")))
    return signed.select("request_key", "provider", "url", "value.token", "value.token_at",
                         F.when(F.col("value").isNull(), F.col("body")).otherwise(body).alias("body"))
