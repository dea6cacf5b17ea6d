"""Request and page rules on small rows written by hand for the test, with the rows they must give."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from jobfeed.operators import links as L
from jobfeed.plans import queries as Q
from jobfeed.schema import CRAWL_PAGES, CRAWL_REQUESTS, ROBOTS_RULES, SITE_PROFILES, START_URLS
from jobfeed.sources.seeds import expand_seeds
from jobfeed.sources.tables import SchemaMismatch, read_table

NOON = dt.datetime(2026, 3, 1, 12)


def table(spark, schema, *rows):
    """Rows given as dicts; columns that a row doesn't name are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_seeds_expand_over_their_range(spark):
    seeds = table(spark, START_URLS,
                  {"provider": "a", "seed_id": 1, "url_template": "http://a.example/", "role": "landing"},
                  {"provider": "a", "seed_id": 2, "url_template": "http://a.example/c{n}?p={n}", "lo": 9, "hi": 11, "role": "listing"},
                  {"provider": "a", "seed_id": 2, "url_template": "http://a.example/c{n}?p={n}", "lo": 9, "hi": 11, "role": "listing"},
                  {"provider": "b", "seed_id": 2, "url_template": "http://b.example/{n}", "lo": 3, "hi": 2, "role": "listing"})
    assert rows_of(expand_seeds(seeds), "provider", "seed_id", "role", "n", "url") == [
        ("a", 1, "landing", None, "http://a.example/"),
        ("a", 2, "listing", 10, "http://a.example/c10?p=10"),
        ("a", 2, "listing", 11, "http://a.example/c11?p=11"),
        ("a", 2, "listing", 9, "http://a.example/c9?p=9")]


def test_one_request_for_each_method_url_and_body(spark):
    def request(key, minute, url, method="GET", body=None):
        return {"request_key": key, "provider": "p", "method": method, "url": url, "body": body,
                "discovered_at": NOON + dt.timedelta(minutes=minute)}
    requests = table(spark, CRAWL_REQUESTS,
                     request("k2", 5, "http://p.example/o?b=2&a=1"), request("k1", 9, "http://p.example/o?a=1&b=2#top"),
                     request("k3", 1, "http://p.example/o?a=1&b=2", "POST", "x"), request("k4", 2, "http://p.example/o?a=1&b=2", "POST"),
                     request("k6", 3, "http://p.example/z"), request("k5", 3, "http://p.example/z", body=""))
    got = rows_of(L.dedupe_requests(requests), "request_key", "method", "url", "body", "discoveries")
    assert got == [("k2", "GET", "http://p.example/o?a=1&b=2", "", 2), ("k3", "POST", "http://p.example/o?a=1&b=2", "x", 1),
                   ("k4", "POST", "http://p.example/o?a=1&b=2", "", 1), ("k5", "GET", "http://p.example/z", "", 2)]
    seen = table(spark, CRAWL_REQUESTS, request("old", 0, "http://p.example/o?b=2&a=1#x"), request("old", 0, "http://p.example/q"))
    assert rows_of(L.dedupe_requests(requests, seen), "request_key") == [("k3",), ("k4",), ("k5",)]


def test_the_longest_robots_rule_decides(spark):
    rules = table(spark, ROBOTS_RULES, *(
        {"host": host, "position": i, "allow": allow, "prefix": prefix} for i, (host, allow, prefix) in enumerate([
            ("P.example", False, "/private"), ("p.example", True, "/private/open"), ("p.example", False, "/*/print"),
            ("p.example", True, "/same"), ("p.example", False, "/same"), ("free.example", False, "/")])))
    profiles = table(spark, SITE_PROFILES, {"provider": "p", "obey_robots": True}, {"provider": "free", "obey_robots": False})
    urls = {"http://p.example/private/x": False, "http://p.example/private/open?x=1": True, "http://P.example/a/b/print": False,
            "http://p.example/same": True, "http://p.example/": True, "http://other.example/private": True,
            "http://free.example/any": True}
    requests = table(spark, CRAWL_REQUESTS, *({"request_key": u, "provider": "free" if "free" in u else "p", "url": u} for u in urls))
    assert rows_of(L.filter_robots(requests, rules, profiles), "url") == sorted((u,) for u, allowed in urls.items() if allowed)


def test_form_bodies_carry_cursor_and_page_size(spark):
    profiles = table(spark, SITE_PROFILES, {"provider": "p", "paging": "offset_post", "page_size": 20},
                     {"provider": "q", "paging": "next_link", "page_size": 20})
    form = {"provider": "p", "role": "listing", "method": "POST", "url": "http://p.example/l"}
    requests = table(spark, CRAWL_REQUESTS, form | {"cursor": 40, "body": "limitstart=40&limit=20&option=com_offres"},
                     form | {"cursor": 40, "body": "other"}, form | {"cursor": 60}, form | {"cursor": 0, "provider": "q"})
    assert rows_of(L.form_requests(requests, profiles), "cursor", "body", "matches") == [
        (40, "limitstart=40&limit=20&option=com_offres", True), (60, "limitstart=60&limit=20&option=com_offres", False)]


def test_live_pages_answered_well_and_were_not_redirected(spark):
    pages = table(spark, CRAWL_PAGES, *({"page_id": i, "status": status, "url": url} for i, (status, url) in enumerate([
        (200, "http://p.example/o"), (204, "http://p.example/o"), (301, "http://p.example/o"), (404, "http://p.example/o"),
        (200, "http://p.example/offre-non-trouvee"), (None, "http://p.example/o"), (200, None)])))
    assert rows_of(L.filter_dead_pages(pages), "page_id") == [(0,), (1,)]


def test_partial_responses_become_tables_and_cursors_advance(spark):
    profiles = table(spark, SITE_PROFILES, {"provider": "p", "layout": "ajax", "paging": "offset_post", "page_size": 15},
                     {"provider": "q", "layout": "table", "paging": "offset_post", "page_size": 10})
    rows = '<tr><td><a href="/o?id=7">Soudeur</a></td></tr>'
    partial = ('<?xml version="1.0"?><partial-response><update><![CDATA[<tr>old</tr>]]></update>'
               f'<update><![CDATA[{rows}]]></update><update><![CDATA[state]]></update></partial-response>')
    page = {"role": "listing", "url": "http://p.example/l", "seed_id": 1}
    pages = table(spark, CRAWL_PAGES, page | {"page_id": 1, "provider": "p", "cursor": 30, "html": partial},
                  page | {"page_id": 2, "provider": "p", "cursor": 45, "html": "<partial-response></partial-response>"},
                  page | {"page_id": 3, "provider": "q", "cursor": 0, "html": f"<table class='adminlist'>{rows}</table>"},
                  page | {"page_id": 4, "provider": "q", "cursor": 10, "html": "<p>Aucune offre"},
                  page | {"page_id": 5, "provider": "p", "cursor": 60})
    empty = "<html><body><table></table></body></html>"
    assert rows_of(L.unwrap_ajax(pages, profiles), "page_id", "html_out") == [
        (1, f"<html><body><table>{rows}</table></body></html>"), (2, empty)]
    assert rows_of(L.advance_cursors(pages, profiles), "page_id", "next_cursor") == [(1, 45), (3, 10)]


@pytest.fixture
def stored(spark, tmp_path):
    """Stored pages and profiles of one site for each layout, with one offer page each."""
    def store(pages):
        table(spark, SITE_PROFILES, *({"provider": p, "layout": p, "seed_host": f"{p}.example"} for p in pages)) \
            .write.parquet(f"{tmp_path}/site_profiles.parquet")
        table(spark, CRAWL_PAGES, *({"page_id": i, "provider": p, "role": "detail", "status": 200, "fetched_at": NOON,
                                     "url": f"http://{p}.example{path}", "html": html}
                                    for i, (p, (path, html)) in enumerate(pages.items()))) \
            .write.parquet(f"{tmp_path}/crawl_pages.parquet")
        return str(tmp_path)
    return store


def test_references_come_from_urls(spark, stored):
    folder = stored({p: (path, "<h1>x</h1>") for p, path in {
        "table": "/offre?x=1&id=A7&y=2", "ajax": "/job.xhtml?id=55#top", "months": "/o.php?a=1&ref=M-3",
        "icons": "/offres/soudeur-WJ-0012/", "jsonld": "/emploi/chef-de-rang-9981?from=list", "meta": "/annonce/vendeur-4410.html"}.items()})
    assert [r.reference for r in Q.reference_from_url(spark, folder).orderBy("page_id").collect()] == [
        "A7", "55", "M-3", "WJ-0012", "9981", "4410"]


def test_a_file_that_differs_is_rejected(spark, tmp_path):
    row = {f.name: None for f in CRAWL_PAGES.fields}
    for i in range(5):
        table(spark, CRAWL_PAGES, row | {"page_id": i}).write.mode("append").parquet(f"{tmp_path}/crawl_pages.parquet")
    assert read_table(spark, str(tmp_path), "crawl_pages").count() == 5
    good = pq.read_table(tmp_path / "crawl_pages.parquet").replace_schema_metadata()
    extra = good.append_column("note", pa.array(["x"] * 5))
    retyped = good.set_column(good.schema.get_field_index("status"), "status", pa.array(["200"] * 5))
    for i, odd in enumerate([extra, retyped]):
        folder = tmp_path / f"odd{i}" / "crawl_pages.parquet"
        folder.mkdir(parents=True)
        for k in range(4):
            pq.write_table(odd if k == 2 else good, folder / f"part-{k}.parquet", coerce_timestamps="us")
        with pytest.raises(SchemaMismatch):
            read_table(spark, str(folder.parent), "crawl_pages")
