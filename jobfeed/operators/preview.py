"""Show what a new layout would change before a site is switched to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.operators.extract import Layout, assemble_offers, live_detail_pages, select_raw_fields
from jobfeed.operators.parse import parse_pages, spread_for_parsing
from jobfeed.operators.validate import validate_offers
from jobfeed.schema import RAW_OFFER_COLUMNS

FIELDS = ["date", "title", "location", "contractKind", "company", "description", "remuneration", "reference", "sector",
          "jobKind"]
NEW = "proposed layout"


def _as_text(field: str) -> Column:
    return F.date_format(field, "yyyy-MM-dd HH:mm:ss") if field == "date" else F.col(field)


def preview_layout_change(pages: DataFrame, profiles: DataFrame, layout: Layout, own: dict[str, Layout] | None = None) -> DataFrame:
    """Offer values and rejections that differ if the providers in ``profiles`` got this layout.

    Returns page_id, provider, field, old_value, new_value, old_code and
    new_code (why the offer is rejected, null if it isn't), one row for each live
    detail page and field whose validated values differ.  Each page is repaired
    once and then read by both layouts.
    """
    live = live_detail_pages(pages).select("page_id", "provider", "url", "fetched_at", "html")
    use = profiles.select("provider", "seed_host", "normalise_contract", F.explode(F.array("layout", F.lit(NEW))).alias("layout"))
    docs = parse_pages(spread_for_parsing(live.join(profiles.select("provider"), "provider", "left_semi"))).drop("html")
    layouts = [r.layout for r in profiles.select("layout").distinct().collect()] + [NEW]
    fields = select_raw_fields(docs.join(use, "provider"), layouts, (own or {}) | {NEW: layout})
    offers = assemble_offers(fields).select(*RAW_OFFER_COLUMNS, (F.col("layout") == NEW).alias("is_new"))
    checked = validate_offers(offers, profiles, keep=["is_new"])
    read = F.struct(F.col("reject_code").alias("code"), *[_as_text(f).alias(f) for f in FIELDS])
    both = checked.groupBy("page_id", "provider").agg(F.max_by(read, ~F.col("is_new")).alias("old"), F.max_by(read, "is_new").alias("new"))
    values = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"old.{f}").alias("old_value"), F.col(f"new.{f}").alias("new_value"))
                       for f in FIELDS])
    changed = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return both.select("page_id", "provider", F.explode(changed).alias("v"), "old", "new").select(
        "page_id", "provider", "v.*", F.col("old.code").alias("old_code"), F.col("new.code").alias("new_code"))
