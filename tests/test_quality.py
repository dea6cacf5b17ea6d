"""Extraction-health reports and onclick links, against plain-Python counts."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from urllib.parse import urljoin

import pandas as pd
import pytest

from jobfeed.operators.links import onclick_links
from jobfeed.plans import queries as Q
from jobfeed.schema import CRAWL_PAGES

from test_links import DEAD, scan_listing


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_offer_field_profile_counts_empty_fields(spark, data_dir):
    offers = Q.extract_offers(spark, data_dir).collect()
    got = {(r.provider, r.field): (r.offers, r.empty, r.empty_share)
           for r in Q.offer_field_profile(spark, data_dir).collect()}
    fields = ["date", "title", "location", "contractKind", "company", "description", "remuneration", "reference",
              "sector", "jobKind"]
    by_provider = defaultdict(list)
    for r in offers:
        by_provider[r.provider].append(r)
    want = {}
    for provider, rows in by_provider.items():
        for f in fields:
            empty = sum(1 for r in rows if r[f] is None or r[f] == "")
            want[(provider, f)] = (len(rows), empty, empty / len(rows))
    assert got.keys() == want.keys()
    for key, (n, e, share) in want.items():
        assert got[key][:2] == (n, e), key
        assert got[key][2] == pytest.approx(share)


def test_offer_reposts_match_plain_grouping(spark, data_dir):
    import re

    def key(v):
        return re.sub(r"\s+", " ", v or "").strip().lower()

    groups = defaultdict(lambda: defaultdict(list))
    for r in Q.extract_offers(spark, data_dir).collect():
        k = (key(r.title), key(r.company), key(r.location))
        if all(k):
            groups[k][r.provider].append(r.uid)
    want = {(*k, p): (len(by_p), len(uids), min(uids)) for k, by_p in groups.items() if len(by_p) > 1
            for p, uids in by_p.items()}
    got = {(r.title_key, r.company_key, r.location_key, r.provider): (r.providers, r.offers, r.first_uid)
           for r in Q.offer_reposts(spark, data_dir).collect()}
    assert got == want


def test_offer_reposts_on_made_up_offers(spark):
    from jobfeed.operators.quality import offer_reposts

    # Made-up offers: one job posted by two agencies with different spacing and
    # case, one posted twice by the same agency only, and rows with empty keys.
    rows = [("a", "a-1", "Cariste H/F", "Logi SA", "Lyon"), ("b", "b-9", " cariste  h/f", "LOGI SA", "lyon "),
            ("b", "b-3", "Cariste H/F", "Logi SA", "Lyon"), ("c", "c-1", "Soudeur", "Acier", "Metz"),
            ("c", "c-2", "Soudeur", "Acier", "Metz"), ("d", "d-1", "Soudeur", "", "Metz"),
            ("e", "e-1", "Soudeur", None, "Metz")]
    df = spark.createDataFrame(rows, "provider string, uid string, title string, company string, location string")
    got = sorted(tuple(r) for r in offer_reposts(df).collect())
    assert got == [("cariste h/f", "logi sa", "lyon", "a", 2, 1, "a-1"),
                   ("cariste h/f", "logi sa", "lyon", "b", 2, 2, "b-3")]


def test_reject_trend_counts_validation_outcomes(spark, data_dir):
    pages = pd.read_parquet(os.path.join(data_dir, "crawl_pages.parquet"), columns=["page_id", "fetched_at"])
    fetched = {int(p): t for p, t in zip(pages.page_id, pages.fetched_at)}
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    outcomes = [None, "missing_fields", "bad_date", "bad_job_kind"]
    for r in Q.validate_offers(spark, data_dir).collect():
        day = fetched[r.page_id].tz_convert("UTC").date()
        counts = want[(r.provider, day)]
        counts[0] += 1
        counts[1 + outcomes.index(r.reject_code)] += 1
    got = {(r.provider, r.day): [r.offers, r.accepted, r.missing_fields, r.bad_date, r.bad_job_kind]
           for r in Q.reject_trend(spark, data_dir).collect()}
    assert got == dict(want)


def test_listing_link_yield_matches_a_hand_scan(spark, data_dir):
    pages = pd.read_parquet(os.path.join(data_dir, "crawl_pages.parquet"))
    live = {u for u, s in zip(pages.url, pages.status)
            if u is not None and s is not None and 200 <= s <= 299 and DEAD not in u}
    want = defaultdict(lambda: [0, 0, 0])
    for r in pages[(pages.role == "listing") & pages.html.notna()].itertuples():
        key = (r.provider, r.fetched_at.tz_convert("UTC").date() if r.fetched_at.tzinfo else r.fetched_at.date())
        targets = [urljoin(r.url, h) for h in scan_listing(r.html).hrefs]
        want[key][0] += 1
        want[key][1] += len(targets)
        want[key][2] += sum(t in live for t in targets)
    got = {(r.provider, r.day): [r.listing_pages, r.links, r.live_links]
           for r in Q.listing_link_yield(spark, data_dir).collect()}
    assert got == dict(want)


def test_onclick_links(spark):
    # Made-up listing pages whose links are onclick handlers.
    html = ("<html><body><div onclick=\"location.href='/offre/12?x=1#top'\">a</div>"
            "<span onclick='ouvrir()'>b</span>"
            "<a onclick=\"window.open('https://other.example/o/5?utm=1')\">c</a>"
            "<li onclick=\"location = '../p/7'\">d</li></body></html>")
    fetched = dt.datetime(2026, 1, 1)
    rows = [(1, "k1", "site", 2, "listing", "https://site.example/emplois/liste?page=2", 200, 1, fetched, html),
            (2, "k2", "site", 2, "listing", "https://site.example/emplois/", 200, 1, fetched, "<p>rien</p>"),
            (3, "k3", "site", 2, "listing", "https://site.example/x", 200, 1, fetched, None)]
    pages = spark.createDataFrame(rows, CRAWL_PAGES)
    got = sorted(tuple(r) for r in onclick_links(pages).collect())
    assert got == [
        (1, 1, "location.href='/offre/12?x=1#top'", "https://site.example/offre/12"),
        (1, 3, "window.open('https://other.example/o/5?utm=1')", "https://other.example/o/5"),
        (1, 4, "location = '../p/7'", "https://site.example/p/7"),
    ]
