"""Extraction health: how full each field is per site, and how many offer
links each listing page yields that lead to a stored live page.

Both reports are single aggregations whose groups are sites (or site and
day), so Spark combines them on the map side before the shuffle; a site
holding most of the pages adds rows to a partial sum, not to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobfeed.functions.dates import utc_day
from jobfeed.functions.text import collapse_spaces
from jobfeed.functions.urls import resolve_url
from jobfeed.operators.extract import is_live
from jobfeed.operators.links import listing_docs
from jobfeed.operators.validate import BAD_DATE, BAD_JOB_KIND, MISSING_FIELDS

# Offer fields whose emptiness is profiled, in record order.
PROFILED_FIELDS = ["date", "title", "location", "contractKind", "company", "description", "remuneration",
                   "reference", "sector", "jobKind"]


def offer_field_profile(offers: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Per provider and field: offers, empty ones and their share.

    A field is empty when NULL or ''; ``date`` is empty when it did not
    parse.  A site whose layout changed shows up as a share jumping to 1.
    """
    fields = fields or PROFILED_FIELDS
    flags = {f"_e_{f}": (F.col(f).isNull() | (F.col(f).cast("string") == "")).cast("long") for f in fields}
    sums = offers.select("provider", *[v.alias(k) for k, v in flags.items()]) \
        .groupBy("provider").agg(F.count(F.lit(1)).alias("offers"), *[F.sum(k).alias(k) for k in flags])
    pairs = ", ".join(f"'{f}', _e_{f}" for f in fields)
    long = sums.select("provider", "offers", F.expr(f"stack({len(fields)}, {pairs}) AS (field, empty)"))
    return long.select("provider", "field", "offers", F.col("empty").cast("long").alias("empty"),
                       (F.col("empty") / F.col("offers")).alias("empty_share"))


def listing_link_yield(pages: DataFrame) -> DataFrame:
    """Per provider and UTC day of the listing fetch: listing pages, offer
    links, links that lead to a stored live page, and the two ratios.

    Links are first counted per (provider, day, url), so the join with the
    live urls carries one row per distinct link target and day, not one per
    link; the live side is reduced to distinct urls.
    """
    docs = listing_docs(pages).select("provider", utc_day(F.col("fetched_at")).alias("day"), "url", "hrefs")
    # One row per link, and one row with no link for a page without any; the
    # row at position 0 (or the link-less row) counts the page itself, so
    # pages are parsed once and counted without a second pass.
    links = docs.select("provider", "day", "url", F.posexplode_outer("hrefs").alias("pos", "href")) \
        .select("provider", "day", resolve_url(F.col("url"), F.col("href")).alias("target"),
                F.coalesce(F.col("pos") == 0, F.lit(True)).alias("first"))
    per_target = links.groupBy("provider", "day", "target").agg(
        F.count("target").alias("n"), F.count_if("first").alias("pages"))
    live = pages.where(is_live(F.col("status"), F.col("url"))) \
        .select(F.col("url").alias("target")).distinct().withColumn("live", F.lit(True))
    out = per_target.join(live, "target", "left").groupBy("provider", "day").agg(
        F.sum("pages").alias("listing_pages"), F.sum("n").alias("links"),
        F.sum(F.when(F.col("live"), F.col("n")).otherwise(0)).alias("live_links"))
    return out.select(
        "provider", "day", F.col("listing_pages").cast("long").alias("listing_pages"), F.col("links").cast("long").alias("links"),
        F.col("live_links").cast("long").alias("live_links"),
        (F.col("links") / F.col("listing_pages")).alias("links_per_page"),
        F.when(F.col("links") > 0, F.col("live_links") / F.col("links")).alias("live_share"))


def reject_trend(validated: DataFrame) -> DataFrame:
    """Per provider and UTC day of the page fetch: offers, accepted ones and
    rejects by reason, so the day a site starts failing validation shows.

    ``validated`` is the output of validation carrying ``fetched_at``.
    """
    code = F.col("reject_code")
    return validated.groupBy("provider", utc_day(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(code.isNull()).alias("accepted"),
        F.count_if(code == MISSING_FIELDS).alias("missing_fields"),
        F.count_if(code == BAD_DATE).alias("bad_date"),
        F.count_if(code == BAD_JOB_KIND).alias("bad_job_kind"))


def _match_key(c: str):
    """Lower-cased text with whitespace runs collapsed, for matching reposts."""
    return F.lower(collapse_spaces(F.col(c)))


def offer_reposts(offers: DataFrame) -> DataFrame:
    """Offers posted by several providers: same title, company and location
    once lower-cased and whitespace-collapsed (all three non-empty).

    One row per (title, company, location) and provider of such a group:
    offers that provider holds for it and its smallest uid.  Both steps are
    map-side combined aggregate followed by a window over groups of at most
    one row per provider, so a very common title never gathers its offers in
    one place, and each page is parsed once.
    """
    keyed = offers.select(_match_key("title").alias("title_key"), _match_key("company").alias("company_key"),
                          _match_key("location").alias("location_key"), "provider", "uid") \
        .where((F.col("title_key") != "") & (F.col("company_key") != "") & (F.col("location_key") != ""))
    keys = ["title_key", "company_key", "location_key"]
    per_provider = keyed.groupBy(*keys, "provider").agg(
        F.count(F.lit(1)).alias("offers"), F.min("uid").alias("first_uid"))
    # A window over the group keys holds at most one row per provider.
    providers = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return per_provider.withColumn("providers", providers).where(F.col("providers") > 1) \
        .select(*keys, "provider", "providers", "offers", "first_uid")

