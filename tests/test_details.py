"""Element-level selections against hand scans of the stored pages with the
standard library's tokenizer: first h1 text and count, landing-page tokens,
text after icons, and label / value cells."""

from __future__ import annotations

import os
import re
from html.parser import HTMLParser

import pandas as pd
import pytest

from jobfeed.functions.text import UNICODE_SPACES
from jobfeed.plans import queries as Q

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "meta", "param", "source",
        "track", "wbr"}
DEAD = "offre-non-trouvee"


def strip(s: str) -> str:
    return s.strip(UNICODE_SPACES)


class _Scan(HTMLParser):
    """Headings, csrf tokens, icon texts and label cells of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.h1_count = 0
        self.h1_depth: int | None = None  # stack depth of the first h1 while it is open
        self.heading: str | None = None
        self.token: str | None = None
        self.token_seen = False
        self.icons: list[list] = []  # [icon, value or None]
        self.pending_icon: list | None = None
        self.rows: list[list] = []  # open rows: list of (start index, [text]) per td
        self.open_cells: list[list] = []
        self.cell_no = 0
        self.pairs: list[tuple[int, str, str]] = []

    def _event(self):
        self.pending_icon = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        self._event()
        if tag == "h1":
            self.h1_count += 1
        if tag == "meta" and a.get("name") == "csrf-token" and not self.token_seen:
            self.token_seen, self.token = True, a.get("content")
        if tag == "tr":
            self.rows.append([])
        if tag == "td" and self.rows:
            cell = [self.cell_no, []]
            self.cell_no += 1
            self.rows[-1].append(cell)
            self.open_cells.append(cell)
        if tag in VOID:
            return
        self.stack.append(tag)
        if tag == "h1" and self.h1_depth is None and self.heading is None:
            self.h1_depth = len(self.stack)
        if tag == "i":
            tokens = (a.get("class") or "").split()
            fa = [t for t in tokens if t.startswith("fa-")]
            if fa:
                self.icons.append([fa[0], None])

    def handle_endtag(self, tag):
        self._event()
        if tag not in self.stack:
            return
        while self.stack:
            top = self.stack.pop()
            if top == "h1" and self.h1_depth is not None and len(self.stack) + 1 == self.h1_depth:
                self.h1_depth = None
                if self.heading is None:
                    self.heading = ""
            if top == "td" and self.open_cells:
                self.open_cells.pop()
            if top == "tr" and self.rows:
                self._close_row(self.rows.pop())
            if top == "i" and self.icons and self.icons[-1][1] is None:
                self.pending_icon = self.icons[-1]
                self.icons[-1][1] = ""
            if top == tag:
                break

    def _close_row(self, cells):
        texts = [(n, "".join(t)) for n, t in cells]
        for (n, label), (_, value) in zip(texts, texts[1:]):
            if strip(label).endswith(":"):
                self.pairs.append((n, strip(label), strip(value)))

    def handle_data(self, data):
        icon = self.pending_icon
        self._event()
        if icon is not None:
            icon[1] = strip(data)
        if self.h1_depth is not None and len(self.stack) == self.h1_depth and self.heading is None:
            self.heading = strip(data)
        for cell in self.open_cells:
            cell[1].append(data)

    def handle_comment(self, data):
        self._event()


def scan(html: str) -> _Scan:
    s = _Scan()
    s.feed(html)
    s.close()
    while s.rows:
        s._close_row(s.rows.pop())
    return s


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def pages(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "crawl_pages.parquet"))


@pytest.fixture(scope="module")
def layouts(data_dir):
    p = pd.read_parquet(os.path.join(data_dir, "site_profiles.parquet"))
    return dict(zip(p.provider, p.layout))


def _live_detail(pages, layouts, wanted):
    ok = pages[(pages.role == "detail") & pages.html.notna() & pages.status.between(200, 299)
               & ~pages.url.fillna(DEAD).str.contains(DEAD)]
    return ok[ok.provider.map(lambda p: layouts.get(p) in wanted)]


def test_page_headings(spark, data_dir, pages):
    html = pages[pages.html.notna()]
    html = html[~html.html.map(lambda h: re.match(r"^\s*<\?xml", h) is not None or "<partial-response" in h)]
    want = {}
    for r in html.itertuples():
        s = scan(r.html)
        want[int(r.page_id)] = (s.heading or "", s.h1_count)
    got = {r.page_id: (r.heading, r.h1_count) for r in Q.page_headings(spark, data_dir).collect()}
    assert got == want


def test_landing_tokens(spark, data_dir, pages):
    landing = pages[(pages.role == "landing") & pages.html.notna()]
    want = {int(r.page_id): (r.provider, scan(r.html).token) for r in landing.itertuples()}
    got = {r.page_id: (r.provider, r.token) for r in Q.landing_tokens(spark, data_dir).collect()}
    assert got == want


def test_icon_fields(spark, data_dir, pages, layouts):
    want = {}
    for r in _live_detail(pages, layouts, {"icons", "meta"}).itertuples():
        for i, (icon, value) in enumerate(scan(r.html).icons):
            want[(int(r.page_id), i + 1)] = (icon, value or "")
    got = {(r.page_id, r.position): (r.icon, r.value) for r in Q.icon_fields(spark, data_dir).collect()}
    assert got == want


def test_labelled_fields(spark, data_dir, pages, layouts):
    want = {}
    for r in _live_detail(pages, layouts, {"table"}).itertuples():
        for i, (_, label, value) in enumerate(sorted(scan(r.html).pairs)):
            want[(int(r.page_id), i + 1)] = (label, value)
    got = {(r.page_id, r.position): (r.label, r.value) for r in Q.labelled_fields(spark, data_dir).collect()}
    assert got == want


def test_label_cells_with_nested_tables(spark):
    import datetime as dt

    from jobfeed.operators.details import label_pairs
    from jobfeed.schema import CRAWL_PAGES

    # Made-up detail pages: a label cell holding its own label table, a th
    # between a label and its value, a label with no next cell, and a value
    # cell holding a nested table.
    pages_html = [
        "<table><tr><td><table><tr><td>Lieu :</td><td>Lyon</td></tr></table>Poste :</td><td>Cariste</td></tr>"
        "<tr><td>Contrat :</td><th>x</th><td>CDD</td></tr><tr><td>Seul :</td></tr></table>",
        "<table><tr><td>Nom :</td><td><table><tr><td>A :</td><td>1</td></tr></table>B</td></tr></table>",
        "<p>pas de table</p>",
    ]
    rows = [(i, f"k{i}", "site", 2, "detail", f"https://site.example/o/{i}", 200, None, dt.datetime(2026, 1, 1), h)
            for i, h in enumerate(pages_html)]
    got = {(r.page_id, r.position): (r.label, r.value)
           for r in label_pairs(spark.createDataFrame(rows, CRAWL_PAGES)).collect()}
    want = {}
    for i, h in enumerate(pages_html):
        for n, (_, label, value) in enumerate(sorted(scan(h).pairs)):
            want[(i, n + 1)] = (label, value)
    assert want[(0, 1)] == ("Lieu :LyonPoste :", "Cariste") and want[(0, 2)] == ("Lieu :", "Lyon")
    assert want[(0, 3)] == ("Contrat :", "CDD") and (0, 4) not in want
    assert got == want
