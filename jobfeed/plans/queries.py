"""Every job as a function of (spark, data_dir) over the stored tables.

``data_dir`` holds one parquet file per table (``crawl_pages.parquet``,
``site_profiles.parquet`` ...).  Jobs that write (publishing, exports,
store rewrites, streams) write under the session's shared folder, named by
``spark.checkpoint.dir``, in a fresh folder per run, and return what they
wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.functions.contract import normalize_contract as contract_rule
from jobfeed.functions.contract import normalize_job_kind as job_kind_rule
from jobfeed.functions.dates import pick_date as pick_date_rule
from jobfeed.functions.terms import terms_in
from jobfeed.functions.text import before_first, collapse_spaces, ustrip
from jobfeed.functions.urls import strip_query
from jobfeed.functions.xpaths import first_text_contains, has_class, string_contains
from jobfeed.operators import extract as X
from jobfeed.operators import links as L
from jobfeed.operators import quality as QA
from jobfeed.operators import validate as V
from jobfeed.operators.details import icon_values, label_pairs, meta_token, page_headings_of
from jobfeed.operators.parse import parse_pages as repair_pages
from jobfeed.operators.parse import spread_for_parsing
from jobfeed.operators.preview import preview_layout_change as preview
from jobfeed.operators.search import search_offers as best_offers
from jobfeed.operators.sites import site_offers
from jobfeed.schema import OFFER_STORE
from jobfeed.session import run_dir, shared_dir
from jobfeed.sources.seeds import expand_seeds as expand_seed_rows
from jobfeed.sources.tables import read_pages as read_tagged_pages
from jobfeed.sources.tables import read_table, stream_table
from jobfeed.streaming.alerts import read_offer_alerts
from jobfeed.streaming.alerts import stream_offer_alerts as alert_stream
from jobfeed.streaming.requests import read_new_requests
from jobfeed.streaming.requests import stream_new_requests as new_request_stream

# Saved searches whose owners are told about new offers.
ALERTS = ["infirmier nuit", "cariste permis", "soudeur CDI", "serveur restauration"]

# The run instant stamped on published offers when a job is run without one:
# fixed, so that reruns give identical files.
DEFAULT_NOW = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _pages(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "crawl_pages")


def _profiles(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "site_profiles")


def _requests(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "crawl_requests")


def _offers(spark: SparkSession, d: str, keep: list[str] | None = None) -> DataFrame:
    return X.extract_offers(_pages(spark, d), _profiles(spark, d), keep=keep)


def _validated(spark: SparkSession, d: str) -> DataFrame:
    return V.validate_offers(_offers(spark, d), _profiles(spark, d))


# -- field rules --------------------------------------------------------------

def normalize_contract(spark: SparkSession, d: str) -> DataFrame:
    """Contract text of every extracted offer and the contract kind it maps to."""
    fields = X.extract_detail_fields(_pages(spark, d), _profiles(spark, d))
    return fields.select("page_id", F.col("contractKind").alias("raw"), contract_rule("contractKind").alias("kind"))


def normalize_job_kind(spark: SparkSession, d: str) -> DataFrame:
    """Job-kind text of pages whose layout carries one, classified."""
    fields = X.extract_detail_fields(_pages(spark, d), _profiles(spark, d), ["icons", "jsonld", "ajax"])
    return fields.select("page_id", F.col("jobKind_raw").alias("raw"), job_kind_rule("jobKind_raw").alias("kind"))


def html_to_text(spark: SparkSession, d: str) -> DataFrame:
    """Description markup of every offer page converted to text."""
    fields = X.extract_detail_fields(_pages(spark, d), _profiles(spark, d))
    return fields.select("page_id", F.col("description").alias("text"))


def description_blocks(spark: SparkSession, d: str) -> DataFrame:
    """Outer markup of each offer page's description elements, joined."""
    fields = X.extract_detail_fields(_pages(spark, d), _profiles(spark, d))
    return fields.select("page_id", "provider", "layout", F.col("description_markup").alias("markup"))


def clean_fields(spark: SparkSession, d: str) -> DataFrame:
    """Titles and locations with whitespace runs collapsed and ends stripped."""
    return _offers(spark, d).select("page_id", collapse_spaces("title").alias("title_clean"),
                                    collapse_spaces("location").alias("location_clean"))


def cut_fields(spark: SparkSession, d: str) -> DataFrame:
    """Location before its first parenthesis, and the department number in it."""
    loc = F.col("location")
    return _offers(spark, d).select(
        "page_id", ustrip(before_first(loc, "(")).alias("location_cut"),
        F.when(loc.rlike(r"^[^(]*\([0-9]+\)"), F.regexp_extract(loc, r"^[^(]*\(([0-9]+)\)", 1)).alias("department"))


def parse_dates(spark: SparkSession, d: str) -> DataFrame:
    """Numeric and ISO date texts of offers and their parsed dates."""
    offers = X.extract_offers(_pages(spark, d), _profiles(spark, d), ["table", "icons", "meta", "ajax", "jsonld"])
    return offers.select("page_id", "date_raw", F.col("date").alias("parsed"))


def parse_named_month_dates(spark: SparkSession, d: str) -> DataFrame:
    """Written-month date texts of offers and their parsed dates."""
    offers = X.extract_offers(_pages(spark, d), _profiles(spark, d), ["months"])
    return offers.select("page_id", "date_raw", F.col("date").alias("parsed"))


def pick_date(spark: SparkSession, d: str) -> DataFrame:
    """First item of an icon page's info list that is a date, else fetch time."""
    prof = _profiles(spark, d).where(F.col("layout") == "icons").select("provider")
    pages = X.live_detail_pages(_pages(spark, d)).join(prof, "provider", "left_semi") \
        .select("page_id", "fetched_at", "html")
    docs = repair_pages(spread_for_parsing(pages))
    items = X.texts_of(f"//ul[{X.has_class('annonce-infos')}]/li")
    return docs.select("page_id", pick_date_rule(items, F.col("fetched_at")).alias("picked"))


def reference_from_url(spark: SparkSession, d: str) -> DataFrame:
    """Each site's offer id derived from the detail url alone."""
    prof = _profiles(spark, d).select("provider", "layout")
    pages = X.live_detail_pages(_pages(spark, d)).join(prof, "provider", "inner")
    url = F.col("url")
    path = F.regexp_replace(strip_query(url), "/+$", "")
    segment = F.substring_index(path, "/", -1)
    query_id = F.regexp_extract(url, r"[?&]id=([^&#]*)", 1)
    ref = (F.when(F.col("layout").isin("table", "ajax"), query_id)
           .when(F.col("layout") == "months", F.substring_index(url, "=", -1))
           .when(F.col("layout") == "icons",
                 F.when(segment.contains("WJ-"), F.concat(F.lit("WJ-"), F.substring_index(segment, "WJ-", -1)))
                 .otherwise(segment))
           .when(F.col("layout") == "jsonld", F.substring_index(segment, "-", -1))
           .when(F.col("layout") == "meta",
                 F.substring_index(F.regexp_replace(segment, r"\.html$", ""), "-", -1)))
    return pages.select("page_id", ref.alias("reference"))


def assemble_offers(spark: SparkSession, d: str) -> DataFrame:
    """Offers projected to the fixed record with constants and derived keys."""
    return _offers(spark, d)


# -- page parsing and selection ----------------------------------------------

def parse_pages(spark: SparkSession, d: str) -> DataFrame:
    """Every stored page repaired once into a well-formed document."""
    pages = _pages(spark, d).where(F.col("html").isNotNull()).select("page_id", "html")
    docs = repair_pages(spread_for_parsing(pages))
    return docs.select("page_id", "xml", (F.size("spans") / 2).cast("int").alias("elements"), "parse_error")


def page_headings(spark: SparkSession, d: str) -> DataFrame:
    """Text of the first h1 of every stored HTML page, and the number of h1s."""
    return page_headings_of(_pages(spark, d))


def labelled_fields(spark: SparkSession, d: str) -> DataFrame:
    """Label and value cells of label-table detail pages."""
    prof = _profiles(spark, d).where(F.col("layout") == "table").select("provider")
    pages = X.live_detail_pages(_pages(spark, d)).join(prof, "provider", "left_semi")
    return label_pairs(pages)


def icon_fields(spark: SparkSession, d: str) -> DataFrame:
    """The text after each icon of icon- and meta-layout detail pages."""
    prof = _profiles(spark, d).where(F.col("layout").isin("icons", "meta")).select("provider")
    pages = X.live_detail_pages(_pages(spark, d)).join(prof, "provider", "left_semi")
    return icon_values(pages)


def landing_tokens(spark: SparkSession, d: str) -> DataFrame:
    """The form token of each stored landing page."""
    return meta_token(_pages(spark, d))


def jsonld_fields(spark: SparkSession, d: str) -> DataFrame:
    """Posting date, locality, organisation and skills from each page's JSON-LD."""
    from jobfeed.functions.jsonld import jsonld_values
    pages = _pages(spark, d).where(F.col("html").isNotNull() & F.col("html").contains("application/ld+json")) \
        .select("page_id", "html")
    docs = repair_pages(spread_for_parsing(pages))
    path = "//script[@type='application/ld+json']"
    has_script = F.xpath_boolean(F.col("xml"), F.lit(path))
    script = F.xpath_string(F.col("xml"), F.lit(f"({path})[1]"))
    staged = docs.where(has_script).withColumn("_script", script)
    values = jsonld_values(F.col("_script"), ["datePosted", "addressLocality", "name", "skills"])
    return staged.select("page_id", values["datePosted"].alias("date_posted"),
                         values["addressLocality"].alias("locality"), values["name"].alias("name"),
                         values["skills"].alias("skills"))


def unwrap_ajax(spark: SparkSession, d: str) -> DataFrame:
    """AJAX listing responses rewritten as HTML tables of their rows."""
    return L.unwrap_ajax(_pages(spark, d), _profiles(spark, d))


def offer_links(spark: SparkSession, d: str) -> DataFrame:
    """Offer links of every listing page, resolved against the page url."""
    return L.offer_links(_pages(spark, d))


def onclick_links(spark: SparkSession, d: str) -> DataFrame:
    """Urls assigned in onclick handlers, query string dropped."""
    return L.onclick_links(_pages(spark, d))


def next_page_links(spark: SparkSession, d: str) -> DataFrame:
    """The next-page link of each listing page, resolved."""
    return L.next_page_links(_pages(spark, d))


def repeated_pager_links(spark: SparkSession, d: str) -> DataFrame:
    """Pager links found more than once on the same page."""
    return L.repeated_pager_links(_pages(spark, d))


def advance_cursors(spark: SparkSession, d: str) -> DataFrame:
    """Next offset of offset-paged listing pages that still had offers."""
    return L.advance_cursors(_pages(spark, d), _profiles(spark, d))


def plan_from_total(spark: SparkSession, d: str) -> DataFrame:
    """Page counts planned from the total shown on first listing pages."""
    return L.plan_from_total(_pages(spark, d), _profiles(spark, d))


def form_requests(spark: SparkSession, d: str) -> DataFrame:
    """Expected POST bodies of offset-paged listing requests, checked against the log."""
    return L.form_requests(_requests(spark, d), _profiles(spark, d))


def dedupe_requests(spark: SparkSession, d: str) -> DataFrame:
    """One row per distinct request with its first discovery."""
    return L.dedupe_requests(_requests(spark, d))


def filter_robots(spark: SparkSession, d: str) -> DataFrame:
    """Requests the robots rules allow (for providers that obey them)."""
    kept = L.filter_robots(_requests(spark, d), read_table(spark, d, "robots_rules"), _profiles(spark, d))
    return kept.select("request_key", "provider", "role", "method", "url", "discovered_at")


def filter_dead_pages(spark: SparkSession, d: str) -> DataFrame:
    """Pages that are live: 2xx and not a not-found redirect."""
    return L.filter_dead_pages(_pages(spark, d)).select("page_id", "provider", "role", "url", "status")


def dangling_links(spark: SparkSession, d: str) -> DataFrame:
    """Offer links that lead to no stored page."""
    return L.dangling_links(_pages(spark, d))


def listing_depth(spark: SparkSession, d: str) -> DataFrame:
    """Stored pages, deepest cursor and links per category listing."""
    return L.listing_depth(_pages(spark, d))


def crawl_frontier(spark: SparkSession, d: str) -> DataFrame:
    """Next requests to fetch, less robots-blocked and already requested ones."""
    return L.crawl_frontier(_pages(spark, d), _requests(spark, d), _profiles(spark, d),
                            read_table(spark, d, "robots_rules"))


def reachable_pages(spark: SparkSession, d: str) -> DataFrame:
    """Urls reachable from the seeds by links, with least depth and storage."""
    shared_dir(spark)
    seeds = expand_seed_rows(read_table(spark, d, "start_urls"))
    return L.reachable_pages(_pages(spark, d), seeds)


# -- sources ------------------------------------------------------------------

def read_pages(spark: SparkSession, d: str) -> DataFrame:
    """Stored pages with their url host and the provider owning that host."""
    return read_tagged_pages(spark, d)


def expand_seeds(spark: SparkSession, d: str) -> DataFrame:
    """Start request urls of every seed over its numeric range."""
    return expand_seed_rows(read_table(spark, d, "start_urls"))


# -- extraction, validation, publishing ----------------------------------------

def extract_offers(spark: SparkSession, d: str) -> DataFrame:
    """Every live detail page of every known provider as a raw offer."""
    return _offers(spark, d)


def _site(layout: str):
    def run(spark: SparkSession, d: str) -> DataFrame:
        return X.extract_offers(_pages(spark, d), _profiles(spark, d), [layout])
    return run


def site_table(spark: SparkSession, d: str) -> DataFrame:
    """Offers of label-table sites."""
    return _site("table")(spark, d)


def site_icons(spark: SparkSession, d: str) -> DataFrame:
    """Offers of icon-labelled sites."""
    return _site("icons")(spark, d)


def site_jsonld(spark: SparkSession, d: str) -> DataFrame:
    """Offers of sites with JSON-LD job postings."""
    return _site("jsonld")(spark, d)


def site_ajax(spark: SparkSession, d: str) -> DataFrame:
    """Offers of sites whose listings come as XML partial responses."""
    return _site("ajax")(spark, d)


def site_months(spark: SparkSession, d: str) -> DataFrame:
    """Offers of sites dated with French month names."""
    return _site("months")(spark, d)


def site_meta(spark: SparkSession, d: str) -> DataFrame:
    """Offers of sites with labelled list items and meta tags."""
    return _site("meta")(spark, d)


def check_required(spark: SparkSession, d: str) -> DataFrame:
    """Empty required fields of each extracted offer."""
    return V.check_required(_offers(spark, d), _profiles(spark, d))


def validate_offers(spark: SparkSession, d: str) -> DataFrame:
    """Every extracted offer, accepted or rejected with its first failing reason."""
    return _validated(spark, d)


def stamp_offers(spark: SparkSession, d: str) -> DataFrame:
    """Accepted offers stamped with one run instant."""
    stamped = V.stamp_offers(V.accepted(_validated(spark, d)), DEFAULT_NOW)
    return stamped.select("page_id", "uid", "created_at", "updated_at")


def _published_with_fetch(spark: SparkSession, d: str) -> DataFrame:
    """Published rows plus the fetch time of their page."""
    validated = V.validate_offers(_offers(spark, d, keep=["fetched_at"]), _profiles(spark, d), keep=["fetched_at"])
    return V.published_rows(validated, DEFAULT_NOW, keep=["fetched_at"])


# A site read by rules alone: criteria lists, labelled spans, dates left to the fetch.
CRITERIA_SITE = X.layout_of({
    "title": X.Rule(f"//div[{has_class('title')}]//h1"),
    "contractKind": X.Rule(f"//div[{has_class('matching-criteria')}]//li", 1),
    "jobKind": X.Rule(f"//div[{has_class('matching-criteria')}]//li", 2),
    "sector": X.Rule(f"//span[{first_text_contains('Secteur :')}]/span"),
    "reference": X.Rule(f"//strong[{string_contains('Référence :')}]/../text()", "last"),
    "description": X.Rule(f"//section[{has_class('job-description')}]"),
})


def extract_custom_layout(spark: SparkSession, d: str) -> DataFrame:
    """Offers of the JSON-LD sites, read by a layout made of rules instead of the built-in one."""
    return X.extract_offers(_pages(spark, d), _profiles(spark, d), ["jsonld"], own={"jsonld": CRITERIA_SITE})


def extract_more_sites(spark: SparkSession, d: str) -> DataFrame:
    """Offers of the fifteen sites that are read by rules alone."""
    return site_offers(_pages(spark, d))


# -- statistics and offer history ---------------------------------------------


def offers_by_contract_location(spark: SparkSession, d: str) -> DataFrame:
    """Valid offers per contract kind and location."""
    return V.accepted(_validated(spark, d)).groupBy("contractKind", "location") \
        .agg(F.count(F.lit(1)).alias("offers"))


def offer_field_profile(spark: SparkSession, d: str) -> DataFrame:
    """Share of extracted offers with each field empty, per provider."""
    return QA.offer_field_profile(_offers(spark, d))


def listing_link_yield(spark: SparkSession, d: str) -> DataFrame:
    """Offer links per listing page and the share leading to a live stored page, per provider and day."""
    return QA.listing_link_yield(_pages(spark, d))


def reject_trend(spark: SparkSession, d: str) -> DataFrame:
    """Accepted and rejected offers by reason, per provider and UTC day of fetch."""
    offers = _offers(spark, d, keep=["fetched_at"])
    return QA.reject_trend(V.validate_offers(offers, _profiles(spark, d), keep=["fetched_at"]))


def offer_reposts(spark: SparkSession, d: str) -> DataFrame:
    """Offers with the same title, company and location posted by several providers."""
    return QA.offer_reposts(_offers(spark, d))


# -- streams -------------------------------------------------------------------


# -- offers over time ---------------------------------------------------------

REVISIT_CUTOFF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
SEARCHES = ["cariste nuit", "infirmier", "électricien maintenance", "vendeur caisse week-end", "chauffeur PL permis"]
SKILL_TERMS = ["permis", "logiciel", "outillage", "cuisine", "vente", "maintenance", "sécurité", "gestion"]


def preview_layout_change(spark: SparkSession, d: str) -> DataFrame:
    """What would change if the JSON-LD sites were read by rules alone."""
    return preview(_pages(spark, d), _profiles(spark, d).where("layout = 'jsonld'"), CRITERIA_SITE)


def tag_skills(spark: SparkSession, d: str, terms: list[str] = SKILL_TERMS) -> DataFrame:
    """The given terms that each offer's description names."""
    return _offers(spark, d).select("page_id", "uid", terms_in(F.col("description"), terms).alias("skills"))
