"""Link jobs against plain-Python scans of the same stored pages.

The scans below walk each listing page with the standard library's HTML
tokenizer and pick links by hand, and walk the link graph breadth-first in
memory, so they share no selection or join logic with the Spark jobs.
"""

from __future__ import annotations

import os
import re
from collections import Counter, deque
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
import pytest

from jobfeed.plans import queries as Q

DEAD = "offre-non-trouvee"


class _ListingScan(HTMLParser):
    """Offer-list hrefs, the first next-page href and pager hrefs of one page."""

    def __init__(self, whole_is_list: bool = False):
        super().__init__(convert_charrefs=True)
        self.whole_is_list = whole_is_list
        self.containers: list[tuple[str, int]] = []  # (tag, depth of that tag when opened)
        self.depth: Counter = Counter()
        self.hrefs: list[str] = []
        self.next_href: str | None = None
        self.pager: list[str] = []

    @staticmethod
    def _classes(attrs) -> list[str]:
        return (dict(attrs).get("class") or "").split()

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag in ("ul", "table", "nav"):
            self.depth[tag] += 1
            kind = {"ul": "offers-list", "table": "adminlist", "nav": "pagination"}[tag]
            if kind in self._classes(attrs):
                self.containers.append((tag, self.depth[tag]))
        if tag != "a" or "href" not in a:
            return
        href = a["href"] or ""
        inside = {t for t, _ in self.containers}
        if self.whole_is_list or "ul" in inside or "table" in inside:
            self.hrefs.append(href)
        if "nav" in inside:
            self.pager.append(href)
        rel = (a.get("rel") or "").split()
        if self.next_href is None and href and ("next" in rel or "next" in self._classes(attrs)):
            self.next_href = href

    def handle_endtag(self, tag):
        if tag in ("ul", "table", "nav") and self.depth[tag] > 0:
            if self.containers and self.containers[-1] == (tag, self.depth[tag]):
                self.containers.pop()
            self.depth[tag] -= 1


def scan_listing(html: str):
    partial = re.match(r"^\s*<\?xml", html) is not None or "<partial-response" in html
    if partial:
        sections = [s for s in re.findall(r"<!\[CDATA\[(.*?)\]\]>", html, re.S) if "<tr" in s]
        scan = _ListingScan(whole_is_list=True)
        scan.feed(sections[-1] if sections else "")
        scan.next_href = None
    else:
        scan = _ListingScan()
        scan.feed(html)
    scan.close()
    return scan


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def pages_pd(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "crawl_pages.parquet"))


@pytest.fixture(scope="module")
def scans(pages_pd):
    listing = pages_pd[(pages_pd.role == "listing") & pages_pd.html.notna()]
    return {int(r.page_id): (r.url, r.provider, scan_listing(r.html)) for r in listing.itertuples()}


def test_offer_links_match_a_hand_scan(spark, data_dir, scans):
    got = sorted((r.page_id, r.position, r.href, r.url) for r in Q.offer_links(spark, data_dir).collect())
    want = sorted((pid, i + 1, h, urljoin(url, h)) for pid, (url, _, s) in scans.items()
                  for i, h in enumerate(s.hrefs))
    assert got == want


def test_next_page_links_match_a_hand_scan(spark, data_dir, scans):
    got = sorted((r.page_id, r.next_url) for r in Q.next_page_links(spark, data_dir).collect())
    want = sorted((pid, urljoin(url, s.next_href)) for pid, (url, _, s) in scans.items() if s.next_href)
    assert got == want


def test_repeated_pager_links_match_a_hand_scan(spark, data_dir, pages_pd):
    got = sorted((r.page_id, r.href, r.occurrences) for r in Q.repeated_pager_links(spark, data_dir).collect())
    want = []
    for r in pages_pd[pages_pd.html.notna()].itertuples():
        if "pagination" not in r.html:
            continue
        s = _ListingScan()
        s.feed(r.html)
        want += [(int(r.page_id), h, n) for h, n in Counter(s.pager).items() if n > 1]
    assert got == sorted(want)


def test_dangling_links_match_a_hand_scan(spark, data_dir, scans, pages_pd):
    stored = set(pages_pd.url.dropna())
    per_url: dict[str, list] = {}
    for pid, (url, provider, s) in sorted(scans.items()):
        for h in s.hrefs:
            per_url.setdefault(urljoin(url, h), []).append((pid, provider))
    want = {u: (min(p for p, _ in v), len(v)) for u, v in per_url.items() if u not in stored}
    rows = Q.dangling_links(spark, data_dir).collect()
    assert {r.url: (r.first_page_id, r.times) for r in rows} == want
    for r in rows:
        assert r.provider in {p for _, p in per_url[r.url]}


def test_reachable_pages_match_breadth_first_search(spark, data_dir, scans, pages_pd):
    seeds = [(r.provider, r.url) for r in Q.expand_seeds(spark, data_dir).collect()]
    stored = set(pages_pd.url.dropna())
    live_listing = {int(p) for p, st, u, role in zip(pages_pd.page_id, pages_pd.status, pages_pd.url, pages_pd.role)
                    if role == "listing" and st is not None and 200 <= st <= 299 and u is not None and DEAD not in u}
    edges: dict[str, set] = {}
    for pid, (url, _, s) in scans.items():
        if pid in live_listing:
            targets = edges.setdefault(url, set())
            targets.update(urljoin(url, h) for h in s.hrefs)
            if s.next_href:
                targets.add(urljoin(url, s.next_href))
    depth = {u: 0 for _, u in seeds if u in stored}
    queue = deque(depth)
    while queue:
        u = queue.popleft()
        for v in edges.get(u, ()):
            if v not in depth:
                depth[v] = depth[u] + 1
                queue.append(v)
    got = {r.url: (r.depth, r.stored) for r in Q.reachable_pages(spark, data_dir).collect()}
    assert got == {u: (d, u in stored) for u, d in depth.items()}


def test_listing_depth_counts(spark, data_dir, scans, pages_pd):
    listing = pages_pd[pages_pd.role == "listing"]
    want: dict = {}
    for r in listing.itertuples():
        key = (r.provider, re.match(r"^[^?#]*", r.url).group(0))
        n = len(scans[int(r.page_id)][2].hrefs) if int(r.page_id) in scans else 0
        pages, links, empty = want.get(key, (0, 0, 0))
        want[key] = (pages + 1, links + n, empty + (n == 0))
    got = {(r.provider, r.listing_url): (r.pages, r.links, r.empty_pages)
           for r in Q.listing_depth(spark, data_dir).collect()}
    assert got == want
