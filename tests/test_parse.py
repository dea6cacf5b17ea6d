"""Page repair: any input becomes well-formed XML whose element spans give
back each element's markup, and a page never fails its task."""

from __future__ import annotations

import os
import re
import xml.etree.ElementTree as ET
from html.parser import HTMLParser

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobfeed.operators.parse import parse_pages, repair_html, repair_html_udf
from jobfeed.sources.tables import read_table

TOKENS = ["<p>", "</p>", "<b>", "</b>", "<div class='a'>", "</div>", "<br>", "<li>", "<ul>", "</ul>", "<td>",
          "<tr>", "<table>", "</table>", "<script>", "</script>", "<!-- c -->", "<!--", "&amp;", "&eacute;",
          "&#233;", "&bogus;", "<", ">", "a", "é", " ", "\n", "\x00", "\x0b", "<x:y a='1'>", "<img src=x>",
          "<a href=\"/o?x=1&y=2\">", "</a>", "<input value=\"v\" value=\"w\">", "]]>", "<?php ?>", "<!DOCTYPE html>",
          "<p a=1 a=2>", "</nope>", "<DIV>", "</Div>", "<h1 _i=9>"]


def _ordinals_in_order(root):
    return [int(e.get("_i")) for e in root.iter()]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(TOKENS), max_size=40))
def test_any_markup_repairs_to_well_formed_xml(tokens):
    html = "".join(tokens)
    xml, spans, parents, error = repair_html(html)
    assert error is None
    root = ET.fromstring(xml)
    ordinals = _ordinals_in_order(root)
    assert ordinals == list(range(len(ordinals)))
    assert len(spans) == 2 * (len(ordinals) - 1)
    for i in range(1, len(ordinals)):
        start, end = spans[2 * i - 2], spans[2 * i - 1]
        piece = ET.fromstring(xml[start:end])
        assert int(piece.get("_i")) == i
    assert parents == [int(e.get("_i")) for child in ordinals[1:] for e in root.iter() if any(int(c.get("_i")) == child for c in e)]


def test_repair_rules():
    xml, _, parents, _ = repair_html("<ul><li>a<li>b</ul><p>x<p>y<br><b>z</p>")
    root = ET.fromstring(xml)
    assert [li.text for li in root.iter("li")] == ["a", "b"]
    assert [p.text for p in root.iter("p")] == ["x", "y"]
    assert root.find(".//p/b").text == "z"
    xml, _, _, _ = repair_html("<p>R&amp;D &eacute; &lt;b&gt;</p>")
    assert ET.fromstring(xml).find("p").text == "R&D é <b>"
    assert repair_html(None) == (None, None, None, None)


def test_parse_pages_on_odd_pages(spark, data_root):
    pages = read_table(spark, os.path.join(data_root, "odd"), "crawl_pages")
    docs = parse_pages(pages.select("page_id", "html"))
    out = docs.select("page_id", "html", "xml", "parse_error",
                      F.xpath_int("xml", F.lit("count(//*)")).alias("elements"),
                      F.size("spans").alias("spans")).collect()
    assert len(out) == pages.count()
    for row in out:
        if row["html"] is None:
            assert row["xml"] is None
            continue
        assert row["parse_error"] is None
        assert row["spans"] == 2 * (row["elements"] - 1)


def test_pages_of_a_batch_are_repaired_a_few_at_a_time():
    pages = [f"<p>{i}" if i % 7 else None for i in range(1000)]
    parts = list(repair_html_udf.func(iter([pa.array(pages), pa.array([], pa.string())])))
    assert max(map(len, parts)) < 100
    assert [doc["xml"] for part in parts for doc in part.to_pylist()] == [repair_html(page)[0] for page in pages]


def test_plain_tags_need_no_tokenizing_and_give_the_same_document(monkeypatch):
    page = ('<div class="a" id="b"><p>one<p>two &amp; three<ul><li>x<li data-k="1">y</ul><br><img src="i.png">'
            '<table><tr><td>1<td>2<tr><td>3</table></div></span>')
    spaced = re.sub("(<[^>]*)>", r"\1 >", page)  # the tokenizer reads tags with a space before their end
    assert repair_html(page) == repair_html(spaced)
    tokenized = []
    slowly = HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: tokenized.append(i) or slowly(self, i))
    repair_html(page)
    assert not tokenized
    odd = '<b id="1" id="2">x</b><a href="?a&amp;b">y</a><script>"</p><p>"</script>'
    assert repair_html(odd)[0] == ('<doc _i="0"><b _i="1" id="1">x</b><a _i="2" href="?a&amp;b">y</a>'
                                   '<script _i="3">"&lt;/p&gt;&lt;p&gt;"</script></doc>')
    assert len(tokenized) == 3
