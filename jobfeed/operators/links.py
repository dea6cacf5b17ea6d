"""Link discovery and crawl planning over stored listing pages.

Links are pulled out of repaired listing pages as arrays (one row per page),
so per-page facts such as "this page had links" need no join; rows are
exploded only where a job returns one row per link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.functions.text import ustrip
from jobfeed.functions.urls import canonical_url, resolve_url, strip_query, url_host, url_path_query
from jobfeed.functions.xpaths import has_class, xall, xstr
from jobfeed.operators.extract import is_live
from jobfeed.operators.parse import parse_pages, spread_for_parsing
from jobfeed.operators.reach import least_depths
from jobfeed.session import shared_dir

# Offer lists on HTML listing pages, and the unwrapped rows of partial responses.
OFFER_LIST_LINKS = (f"//ul[{has_class('offers-list')}]//a[@href]/@href"
                    f" | //table[{has_class('adminlist')}]//a[@href]/@href")
UNWRAPPED_LINKS = "//table//a[@href]/@href"
NEXT_LINK = ("(//a[(contains(concat(' ', normalize-space(@rel), ' '), ' next ') or "
             + has_class("next") + ") and string-length(@href) > 0])[1]/@href")
PAGER_LINKS = f"//nav[{has_class('pagination')}]//a/@href"
RESULT_COUNT = f"//div[{has_class('result-count')}]//h3//span"

PARTIAL_ROOT = r"(?s)^\x{FEFF}?\s*(?:<\?xml.*?\?>\s*)?(?:<!--.*?-->\s*)*<partial-response\b"
FORM_OPTION = "com_offres"


def is_partial_response(html: Column) -> Column:
    """XML partial responses (AJAX listing updates) rather than HTML pages.

    Only the root element tells: XHTML pages start with an XML declaration too.
    """
    return F.coalesce(html.rlike(PARTIAL_ROOT), F.lit(False))


def unwrap_cdata_rows(html: Column) -> Column:
    """HTML page made of the table rows in the last CDATA section holding ``<tr``."""
    sections = F.regexp_extract_all(html, F.lit(r"(?s)<!\[CDATA\[(.*?)\]\]>"), 1)
    rows = F.try_element_at(F.filter(sections, lambda s: s.contains("<tr")), F.lit(-1))
    return F.concat(F.lit("<html><body><table>"), F.coalesce(rows, F.lit("")),
                    F.lit("</table></body></html>"))


def unwrap_ajax(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Listing pages of AJAX-layout sites, rewritten as HTML tables."""
    ajax = profiles.where(F.col("layout") == "ajax").select("provider")
    listing = pages.where((F.col("role") == "listing") & F.col("html").isNotNull())
    return listing.join(ajax, "provider", "left_semi") \
        .select("page_id", unwrap_cdata_rows(F.col("html")).alias("html_out"))


def listing_docs(pages: DataFrame) -> DataFrame:
    """Listing pages with a body, unwrapped when partial, repaired once.

    Adds ``partial`` (bool), ``hrefs`` (offer-list hrefs in document order)
    and ``next_href`` (first next-page href, NULL when none).
    """
    listing = pages.where((F.col("role") == "listing") & F.col("html").isNotNull())
    partial = is_partial_response(F.col("html"))
    prepared = listing.withColumn("partial", partial) \
        .withColumn("html", F.when(F.col("partial"), unwrap_cdata_rows(F.col("html"))).otherwise(F.col("html")))
    docs = parse_pages(spread_for_parsing(prepared)).drop("html")
    xml = F.col("xml")
    hrefs = F.when(F.col("partial"), xall(xml, UNWRAPPED_LINKS)).otherwise(xall(xml, OFFER_LIST_LINKS))
    next_href = F.when(~F.col("partial"), xstr(xml, NEXT_LINK))
    return docs.withColumns({"hrefs": hrefs, "next_href": F.when(next_href != "", next_href)}) \
        .drop("xml", "spans")


def offer_links(pages: DataFrame) -> DataFrame:
    """One row per offer link of each listing page: position, href, resolved url."""
    docs = listing_docs(pages)
    return docs.select("page_id", "url", F.posexplode("hrefs").alias("pos", "href")) \
        .select("page_id", (F.col("pos") + 1).cast("int").alias("position"), "href",
                resolve_url(F.col("url"), F.col("href")).alias("url"))


def next_page_links(pages: DataFrame) -> DataFrame:
    """First next-page link of each HTML listing page, resolved."""
    docs = listing_docs(pages).where(F.col("next_href").isNotNull())
    return docs.select("page_id", resolve_url(F.col("url"), F.col("next_href")).alias("next_url"))


def repeated_pager_links(pages: DataFrame) -> DataFrame:
    """Pager hrefs that occur more than once on the same page.

    Only pages whose body mentions ``pagination`` can hold such a pager, so
    the others are never parsed.
    """
    candidates = pages.where(F.col("html").isNotNull() & F.col("html").contains("pagination")) \
        .select("page_id", "html")
    docs = parse_pages(spread_for_parsing(candidates))
    links = docs.select("page_id", F.explode(xall(F.col("xml"), PAGER_LINKS)).alias("href"))
    return links.groupBy("page_id", "href").agg(F.count(F.lit(1)).alias("occurrences")) \
        .where(F.col("occurrences") > 1)


ONCLICK_URL = r"""(?:location(?:\.href)?|window\.open\()\s*=?\s*['"]([^'"]+)['"]"""


def onclick_links(pages: DataFrame) -> DataFrame:
    """URLs assigned in ``onclick`` handlers, query string dropped, resolved.

    Only pages whose body mentions ``onclick``, in any case, are parsed.
    """
    candidates = pages.where(F.col("html").isNotNull() & F.col("html").rlike("(?i)onclick")) \
        .select("page_id", "url", "html")
    docs = parse_pages(spread_for_parsing(candidates))
    handlers = docs.select("page_id", "url",
                           F.posexplode(xall(F.col("xml"), "//*[@onclick]/@onclick")).alias("pos", "onclick"))
    target = F.regexp_extract(F.col("onclick"), ONCLICK_URL, 1)
    return handlers.where(target != "").select(
        "page_id", (F.col("pos") + 1).cast("int").alias("position"), "onclick",
        resolve_url(F.col("url"), strip_query(target)).alias("url"))


def advance_cursors(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Next offset for each offset-paged listing page that had offer links."""
    offset_sites = profiles.where(F.col("paging") == "offset_post").select("provider", "page_size")
    listing = pages.where(F.col("cursor").isNotNull()).join(offset_sites, "provider", "inner")
    docs = listing_docs(listing)
    return docs.where(F.size("hrefs") > 0).select(
        "page_id", "provider", "seed_id", "url", (F.col("cursor") + F.col("page_size")).alias("next_cursor"))


def pages_from_total(total: Column, size: Column) -> tuple[Column, Column]:
    """(floor rule, true ceiling) page counts for ``total`` offers of ``size`` per page.

    The floor rule is the one the sites' load-everything requests use:
    ``total div size``, plus one only when ``size`` divides ``total``.
    """
    floor_rule = (F.floor(total / size) + F.when(F.pmod(total, size) == 0, 1).otherwise(0)).cast("int")
    ceil = F.ceil(total / size).cast("int")
    return F.when(total.isNotNull(), floor_rule), F.when(total.isNotNull(), ceil)


def plan_from_total(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """First listing pages of link-paged sites: advertised total and page counts."""
    sites = profiles.where(F.col("paging") == "next_link").select("provider", "page_size")
    first = pages.where((F.col("role") == "listing") & (F.col("cursor") == 1)).join(sites, "provider", "inner")
    first = first.where(F.col("html").isNotNull() & ~is_partial_response(F.col("html")))
    docs = parse_pages(spread_for_parsing(first))
    total = ustrip(xstr(F.col("xml"), RESULT_COUNT)).try_cast("int")
    with_total = docs.select("page_id", "provider", "page_size", total.alias("total"))
    floor_rule, ceil = pages_from_total(F.col("total"), F.col("page_size"))
    # Pages whose body is missing still get a row, with NULL totals.
    missing = pages.where((F.col("role") == "listing") & (F.col("cursor") == 1)) \
        .join(sites, "provider", "inner") \
        .where(F.col("html").isNull() | is_partial_response(F.col("html"))) \
        .select("page_id", "provider", "page_size", F.lit(None).cast("int").alias("total"))
    return with_total.unionByName(missing).select(
        "page_id", "provider", "total", floor_rule.alias("pages_floor"), ceil.alias("pages_ceil"))


def form_body(cursor: Column, page_size: Column) -> Column:
    """POST body of an offset-paged listing request."""
    return F.concat(F.lit("limitstart="), cursor.cast("string"), F.lit("&limit="), page_size.cast("string"),
                    F.lit("&option=" + FORM_OPTION))


def form_requests(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Expected POST bodies per (provider, url, cursor), and whether one was sent."""
    sites = profiles.where(F.col("paging") == "offset_post").select("provider", "page_size")
    posts = requests.where((F.col("role") == "listing") & (F.col("method") == "POST")) \
        .join(sites, "provider", "inner") \
        .withColumn("expected", form_body(F.col("cursor"), F.col("page_size")))
    return posts.groupBy("provider", "url", "cursor").agg(
        F.first("expected").alias("body"),
        F.coalesce(F.bool_or(F.coalesce(F.col("body") == F.col("expected"), F.lit(False))),
                   F.lit(False)).alias("matches"))


def request_identity(method: Column, url: Column, body: Column) -> list[Column]:
    """(method, canonical url, body with NULL as '') — one identity per request."""
    return [method.alias("method"), canonical_url(url).alias("url"), F.coalesce(body, F.lit("")).alias("body")]


def dedupe_requests(requests: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """One row per request identity with its first discovery, but for those already ``seen`` (method, url, body).

    ``min_by`` is a partial aggregate, so a hot identity is combined on the
    map side before the shuffle.
    """
    ident = requests.select(*request_identity(F.col("method"), F.col("url"), F.col("body")),
                            "request_key", "provider", "discovered_at")
    first = F.min_by(F.struct("request_key", "provider"), F.struct("discovered_at", "request_key"))
    agg = ident.groupBy("method", "url", "body").agg(
        first.alias("first"), F.count(F.lit(1)).alias("discoveries"), F.min("discovered_at").alias("first_seen"))
    if seen is not None:
        known = seen.select(*request_identity(F.col("method"), F.col("url"), F.col("body"))).distinct()
        agg = agg.join(known, ["method", "url", "body"], "left_anti")
    return agg.select("method", "url", "body", F.col("first.request_key").alias("request_key"),
                      F.col("first.provider").alias("provider"), "discoveries", "first_seen")


def robots_by_host(rules: DataFrame) -> DataFrame:
    """One row per lower-cased host with its distinct rules as an array."""
    distinct = rules.select(F.lower("host").alias("host"), "position", "allow", "prefix").distinct()
    pattern = F.concat(F.lit("^"), F.array_join(
        F.transform(F.split(F.col("prefix"), r"\*", -1), lambda p: F.concat(F.lit("\\Q"), p, F.lit("\\E"))),
        ".*"))
    return distinct.groupBy("host").agg(F.collect_list(F.struct(
        F.length("prefix").alias("len"), (-F.col("position")).alias("neg_pos"), "allow", "prefix",
        F.col("prefix").contains("*").alias("wild"), pattern.alias("pattern"))).alias("rules"))


def robots_allowed(host_rules: Column, path: Column) -> Column:
    """Whether the longest matching prefix (ties: smaller position) allows ``path``."""
    matching = F.filter(host_rules, lambda r: F.when(r["wild"], F.regexp_like(path, r["pattern"]))
                        .otherwise(path.startswith(r["prefix"])))
    best = F.try_element_at(F.array_sort(matching, lambda a, b: F.when(
        (a["len"] > b["len"]) | ((a["len"] == b["len"]) & (a["neg_pos"] > b["neg_pos"])), F.lit(-1))
        .when((a["len"] == b["len"]) & (a["neg_pos"] == b["neg_pos"]), F.lit(0)).otherwise(F.lit(1))), F.lit(1))
    return F.coalesce(best["allow"], F.lit(True))


def filter_robots(requests: DataFrame, rules: DataFrame, profiles: DataFrame) -> DataFrame:
    """Requests that robots rules allow, for providers that obey them.

    Rules are grouped per host (one small row per host) and joined on host;
    each request then finds its best rule with array functions, so no request
    is multiplied by its host's rules and no regrouping is needed.
    """
    obey = profiles.select("provider", "obey_robots")
    by_host = robots_by_host(rules)
    req = requests.join(obey, "provider", "left").withColumn("_host", url_host(F.col("url")))
    joined = req.join(by_host.withColumnRenamed("host", "_host"), "_host", "left")
    allowed = F.when(F.col("rules").isNull(), F.lit(True)) \
        .otherwise(robots_allowed(F.col("rules"), url_path_query(F.col("url"))))
    keep = ~F.coalesce(F.col("obey_robots"), F.lit(False)) | allowed
    return joined.where(keep).drop("_host", "rules", "obey_robots")


def filter_dead_pages(pages: DataFrame) -> DataFrame:
    """Pages with a 2xx status and no not-found redirect; NULLs drop the row."""
    return pages.where(is_live(F.col("status"), F.col("url")))


def dangling_links(pages: DataFrame) -> DataFrame:
    """Offer links whose resolved url has no stored page.

    Links are pre-aggregated per url before the anti join, so the shuffle
    carries one row per distinct url, not one per link.
    """
    docs = listing_docs(pages)
    links = docs.select("page_id", "provider", F.explode("hrefs").alias("href"), "url") \
        .select("page_id", "provider", resolve_url(F.col("url"), F.col("href")).alias("url"))
    per_url = links.groupBy("url").agg(
        F.min_by("provider", "page_id").alias("provider"), F.min("page_id").alias("first_page_id"),
        F.count(F.lit(1)).alias("times"))
    stored = pages.select("url").where(F.col("url").isNotNull())
    return per_url.join(stored, "url", "left_anti")


def listing_depth(pages: DataFrame) -> DataFrame:
    """Per provider and category listing: stored pages, deepest cursor, links."""
    docs = listing_docs(pages).withColumn("n_links", F.size("hrefs"))
    listing_all = pages.where(F.col("role") == "listing")
    # Listing rows without a body hold no links but still count as pages.
    bodiless = listing_all.where(F.col("html").isNull()).select(
        "provider", "url", "cursor", F.lit(0).alias("n_links"))
    rows = docs.select("provider", "url", "cursor", "n_links").unionByName(bodiless)
    return rows.groupBy("provider", strip_query(F.col("url")).alias("listing_url")).agg(
        F.count(F.lit(1)).alias("pages"), F.max("cursor").alias("max_cursor"),
        F.sum("n_links").cast("long").alias("links"),
        F.count_if(F.col("n_links") == 0).alias("empty_pages"))


def _candidate(kind: str, href: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), href.alias("href"))


def link_candidates(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every request the stored listing pages point to, before filtering.

    Offer links become GET detail requests, next-page links GET listing
    requests, and cursors of offset-paged sites POST listing requests.  All
    of a page's candidates are gathered into one array and exploded once,
    so each page is parsed once for the three kinds.
    """
    sites = profiles.select("provider", "paging", "page_size")
    docs = listing_docs(pages.join(sites, "provider", "left"))
    has_cursor = (F.col("paging") == "offset_post") & F.col("cursor").isNotNull() & (F.size("hrefs") > 0)
    empty = F.array().cast("array<struct<kind:string,href:string>>")
    items = F.concat(
        F.transform("hrefs", lambda h: _candidate("detail", h)),
        F.when(F.col("next_href").isNotNull(), F.array(_candidate("next", F.col("next_href")))).otherwise(empty),
        F.when(F.coalesce(has_cursor, F.lit(False)), F.array(_candidate("cursor", F.lit(None).cast("string"))))
        .otherwise(empty))
    rows = docs.select("provider", "url", "cursor", "page_size", F.explode(items).alias("c"))
    kind = F.col("c.kind")
    next_cursor = F.col("cursor") + F.col("page_size")
    return rows.select(
        "provider",
        F.when(kind == "detail", F.lit("detail")).otherwise(F.lit("listing")).alias("role"),
        F.when(kind == "cursor", F.lit("POST")).otherwise(F.lit("GET")).alias("method"),
        F.when(kind == "cursor", F.col("url")).otherwise(resolve_url(F.col("url"), F.col("c.href"))).alias("url"),
        F.when(kind == "cursor", form_body(next_cursor, F.col("page_size"))).alias("body"),
        F.when(kind == "next", F.col("cursor") + 1).when(kind == "cursor", next_cursor)
        .otherwise(F.lit(None).cast("int")).alias("cursor"))


def crawl_frontier(pages: DataFrame, requests: DataFrame, profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Next requests to fetch: discovered links less robots-blocked and known ones."""
    candidates = link_candidates(pages, profiles)
    allowed = filter_robots(candidates, rules, profiles)
    ident = allowed.select("provider", "role", "cursor",
                           *request_identity(F.col("method"), F.col("url"), F.col("body")))
    known = requests.select(*request_identity(F.col("method"), F.col("url"), F.col("body"))).distinct()
    fresh = ident.join(known, ["method", "url", "body"], "left_anti")
    pick = F.min_by(F.struct("provider", "role", "cursor"), F.struct("provider", "role", "cursor"))
    return fresh.groupBy("method", "url", "body").agg(pick.alias("p")).select(
        F.col("p.provider").alias("provider"), F.col("p.role").alias("role"), "method", "url", "body",
        F.col("p.cursor").alias("cursor"))


def link_edges(pages: DataFrame) -> DataFrame:
    """(src_url, dst_url) for every offer and next-page link of a live listing page."""
    live = pages.where(is_live(F.col("status"), F.col("url")))
    docs = listing_docs(live)
    links = F.concat(F.col("hrefs"), F.when(F.col("next_href").isNotNull(), F.array("next_href"))
                     .otherwise(F.array().cast("array<string>")))
    return docs.select(F.col("url").alias("src_url"), F.explode(links).alias("href")) \
        .select("src_url", resolve_url(F.col("src_url"), F.col("href")).alias("dst_url")).distinct()


def reachable_pages(pages: DataFrame, seeds: DataFrame, max_depth: int | None = 50) -> DataFrame:
    """Urls reachable from the seed pages by at most ``max_depth`` links, with least depth.

    ``max_depth`` of None walks to the end.  Only pages with links of their
    own are walked.  Urls without links, by far the most, are attached in one
    join at the end.
    """
    stored_urls = pages.select("url").where(F.col("url").isNotNull()).distinct() \
        .withColumn("stored", F.lit(True))
    shared_dir(pages.sparkSession)
    edges = link_edges(pages).checkpoint()
    walked = edges.join(edges.select(F.col("src_url").alias("dst_url")).distinct(), "dst_url", "left_semi")
    start = seeds.select("provider", "url").join(stored_urls.select("url"), "url", "inner")
    reached = least_depths(start.select(F.col("url").alias("node"), F.col("provider").alias("label")),
                           walked.select(F.col("src_url").alias("src"), F.col("dst_url").alias("dst"))) \
        .select(F.col("node").alias("url"), F.col("label").alias("provider"), "depth")
    if max_depth is not None:
        reached = reached.where(F.col("depth") <= max_depth)
    linked = reached.join(edges, reached["url"] == edges["src_url"], "inner") \
        .select(F.col("dst_url").alias("url"), "provider", (F.col("depth") + 1).alias("depth"))
    if max_depth is not None:
        linked = linked.where(F.col("depth") <= max_depth)
    return reached.unionByName(linked).groupBy("url").agg(F.min(F.struct("depth", "provider")).alias("first")) \
        .join(stored_urls, "url", "left") \
        .select("url", "first.provider", F.col("first.depth").cast("int").alias("depth"),
                F.coalesce("stored", F.lit(False)).alias("stored"))


# -- reference SQL (DuckDB, tables registered as views by name) ---------------

# Live pages: 2xx status and not a not-found redirect.
FILTER_DEAD_PAGES_SQL = """
SELECT page_id, provider, role, url, status
FROM crawl_pages
WHERE status BETWEEN 200 AND 299 AND NOT contains(url, 'offre-non-trouvee')
"""

# Expected POST bodies of offset-paged listings and whether one was sent.
FORM_REQUESTS_SQL = """
WITH posts AS (
  SELECT r.provider, r.url, r.cursor, r.body AS sent,
         'limitstart=' || CAST(r.cursor AS VARCHAR) || '&limit=' || CAST(p.page_size AS VARCHAR)
           || '&option=com_offres' AS expected
  FROM crawl_requests r JOIN site_profiles p USING (provider)
  WHERE r.role = 'listing' AND r.method = 'POST' AND p.paging = 'offset_post')
SELECT provider, url, cursor, min(expected) AS body,
       bool_or(coalesce(sent = expected, false)) AS matches
FROM posts GROUP BY provider, url, cursor
"""

# Partial responses of AJAX sites rewritten as an HTML table of their rows.
UNWRAP_AJAX_SQL = """
SELECT c.page_id,
       '<html><body><table>'
         || coalesce(list_filter(regexp_extract_all(c.html, '<!\\[CDATA\\[([\\s\\S]*?)\\]\\]>', 1),
                                 lambda s: contains(s, '<tr'))[-1], '')
         || '</table></body></html>' AS html_out
FROM crawl_pages c JOIN site_profiles p USING (provider)
WHERE p.layout = 'ajax' AND c.role = 'listing' AND c.html IS NOT NULL
"""

# One row per request identity (method, canonical url, body) with its first discovery.
DEDUPE_REQUESTS_SQL = """
WITH split AS (
  SELECT *, regexp_replace(url, '#.*$', '') AS nf FROM crawl_requests),
ident AS (
  SELECT method,
         CASE WHEN contains(nf, '?') THEN
           split_part(nf, '?', 1) || '?' || array_to_string(list_transform(list_sort(list_transform(
             string_split(substr(nf, strpos(nf, '?') + 1), '&'),
             lambda q: {'n': split_part(q, '=', 1),
                   'v': CASE WHEN contains(q, '=') THEN substr(q, strpos(q, '=') + 1) ELSE '' END,
                   'r': q})), lambda s: s.r), '&')
         ELSE nf END AS url,
         coalesce(body, '') AS body, request_key, provider, discovered_at
  FROM split)
SELECT method, url, body,
       first(request_key ORDER BY discovered_at, request_key) AS request_key,
       first(provider ORDER BY discovered_at, request_key) AS provider,
       count(*) AS discoveries,
       min(discovered_at) AS first_seen
FROM ident GROUP BY method, url, body
"""

# Requests the host's robots rules allow, for providers that obey them.
FILTER_ROBOTS_SQL = """
WITH rules AS (SELECT DISTINCT lower(host) AS host, position, allow, prefix FROM robots_rules),
req AS (
  SELECT row_number() OVER () AS rid, r.*,
         lower(regexp_replace(regexp_replace(
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS h,
         CASE WHEN regexp_extract(url, '^(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)', 1) = '' THEN '/'
              ELSE regexp_extract(url, '^(?:[^:/?#]+:)?(?://[^/?#]*)?([^?#]*)', 1) END
           || regexp_extract(url, '^(?:[^:/?#]+:)?(?://[^/?#]*)?[^?#]*(\\?[^#]*)?', 1) AS path
  FROM crawl_requests r),
best AS (
  SELECT req.rid, arg_max(rules.allow, (length(rules.prefix), -rules.position)) AS allow
  FROM req JOIN rules ON rules.host = req.h
  WHERE CASE WHEN contains(rules.prefix, '*')
             THEN regexp_matches(req.path, '^' || array_to_string(
                    list_transform(string_split(rules.prefix, '*'), lambda x: regexp_escape(x)), '.*'))
             ELSE starts_with(req.path, rules.prefix) END
  GROUP BY req.rid)
SELECT req.request_key, req.provider, req.role, req.method, req.url, req.discovered_at
FROM req
LEFT JOIN site_profiles p ON p.provider = req.provider
LEFT JOIN best ON best.rid = req.rid
WHERE NOT coalesce(p.obey_robots, false) OR coalesce(best.allow, true)
"""
