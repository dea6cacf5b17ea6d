"""Declared schemas of the stored tables and the column order of job outputs."""

from __future__ import annotations

from pyspark.sql import types as T

CRAWL_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("seed_id", T.IntegerType()),
    T.StructField("role", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("cursor", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

CRAWL_REQUESTS = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("seed_id", T.IntegerType()),
    T.StructField("role", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("cursor", T.IntegerType()),
    T.StructField("discovered_at", T.TimestampType()),
    T.StructField("src_page_id", T.LongType()),
])

SITE_PROFILES = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("layout", T.StringType()),
    T.StructField("seed_host", T.StringType()),
    T.StructField("required", T.ArrayType(T.StringType())),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("paging", T.StringType()),
    T.StructField("obey_robots", T.BooleanType()),
    T.StructField("normalise_contract", T.BooleanType()),
])

START_URLS = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("seed_id", T.IntegerType()),
    T.StructField("url_template", T.StringType()),
    T.StructField("lo", T.IntegerType()),
    T.StructField("hi", T.IntegerType()),
    T.StructField("role", T.StringType()),
])

ROBOTS_RULES = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("allow", T.BooleanType()),
    T.StructField("prefix", T.StringType()),
])

OFFER_STORE = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("reference", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("contractKind", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("jobKind", T.StringType()),
    T.StructField("remuneration", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

LISTING_REFETCHES = T.StructType([*CRAWL_PAGES.fields, T.StructField("run_no", T.IntegerType())])

TABLES = {
    "crawl_pages": CRAWL_PAGES,
    "listing_refetches": LISTING_REFETCHES,
    "crawl_requests": CRAWL_REQUESTS,
    "site_profiles": SITE_PROFILES,
    "start_urls": START_URLS,
    "robots_rules": ROBOTS_RULES,
    "offer_store": OFFER_STORE,
}

# The published offer record: 22 fields in this order, keyed by page_id.
OFFER_FIELDS = [
    "date", "title", "location", "contractKind", "company", "companyId", "description",
    "remuneration", "url", "reference", "offerId", "status", "provider", "domain", "uid",
    "sector", "jobKind", "skills", "descriptionPlus", "chunk", "created_at", "updated_at",
]
OFFER_COLUMNS = ["page_id"] + OFFER_FIELDS
# Extracted rows keep the date text beside the parsed date until validation.
RAW_OFFER_COLUMNS = ["page_id", "date", "date_raw"] + OFFER_FIELDS[1:]
VALIDATED_COLUMNS = RAW_OFFER_COLUMNS + ["reject_code", "reject_detail"]
STORE_COLUMNS = [f.name for f in OFFER_STORE.fields]
