"""Layouts made of rules, and pages as real sites serve them; all pages are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from jobfeed.functions.jsonld import jsonld_values
from jobfeed.operators.extract import Rule, extract_offers, layout_of
from jobfeed.operators.links import offer_links, onclick_links, reachable_pages
from jobfeed.plans import queries as Q
from jobfeed.schema import CRAWL_PAGES
from jobfeed.sources.tables import read_table

NOW = dt.datetime(2026, 3, 4, 5, 6, 7)


def stored(spark, *pages):
    """Page rows from (url, role, html)."""
    base = {"request_key": "k", "provider": "new", "seed_id": 1, "status": 200, "cursor": 1, "fetched_at": NOW}
    rows = [tuple({**base, "page_id": i, "url": u, "role": r, "html": h}[f.name] for f in CRAWL_PAGES.fields)
            for i, (u, r, h) in enumerate(pages)]
    return spark.createDataFrame(rows, CRAWL_PAGES)


def profile(spark):
    return spark.createDataFrame([("new", "mine", "www.new.example", False)],
                                 "provider string, layout string, seed_host string, normalise_contract boolean")


def test_a_new_site_needs_rules_only(spark):
    page = """<html><head><meta property="og:site_name" content="Acme &amp; fils"></head><body><h1> Soudeur </h1>
      <ul class="info"><li>Lyon</li><li>CDD</li><li>Temps partiel</li></ul><p><b>Ref :</b> ignored<br> A-17 </p>
      <dl><dt>Secteur</dt><dd>Métal</dd></dl><div id="d">Un <b>poste</b></div><i>Publié le 03/02/2026</i></body></html>"""
    layout = layout_of({
        "title": Rule("//h1"), "location": Rule("//ul[@class='info']/li"), "contractKind": Rule("//ul[@class='info']/li", 2),
        "jobKind": Rule("//ul[@class='info']/li", "last"), "company": Rule("//meta[@property='og:site_name']/@content"),
        "reference": Rule("//b[.='Ref :']/../text()", "last"), "sector": Rule("//dt[.='Secteur']/following-sibling::dd"),
        "remuneration": Rule("//ul[@class='info']/li", "all"), "description": Rule("//div[@id='d']"),
        "date": Rule("//i", after=" le ")})
    pages = stored(spark, ("https://www.new.example/1", "detail", page), ("https://www.new.example/2", "detail", "<p>"))
    full, bare = extract_offers(pages, profile(spark), own={"mine": layout}).orderBy("page_id").collect()
    assert (full.title, full.location, full.contractKind, full.jobKind) == ("Soudeur", "Lyon", "CDD", "Temps partiel")
    assert (full.company, full.reference, full.sector) == ("Acme & fils", "A-17", "Métal")
    assert (full.remuneration, full.description.strip(), full.uid) == ("Lyon, CDD, Temps partiel", "Un poste", "new-A-17")
    assert full.date == dt.datetime(2026, 2, 3) and bare.title == "" and bare.date is None


def test_rules_that_restate_a_built_in_layout_give_its_values(spark, small_dir):
    same = ["page_id", "title", "sector", "reference"]
    own = Q.extract_custom_layout(spark, small_dir)
    assert own.count() > 0
    assert sorted(own.select(same).collect()) == sorted(Q.site_jsonld(spark, small_dir).select(same).collect())


def test_xhtml_pages_and_attribute_white_space(spark):
    page = ("<?xml version='1.0' encoding='utf-8'?>\n<!DOCTYPE html><html><body><ul class='offers-list'>"
            "<li><a href='/a\tb'>x</a></li></ul></body></html>")
    rows = offer_links(stored(spark, ("https://www.new.example/l", "listing", page))).collect()
    assert [r.href for r in rows] == ["/a\tb"]


def test_handlers_in_any_case(spark):
    page = """<div onClick="location.href='/job/7?x=1'">go</div>"""
    [row] = onclick_links(stored(spark, ("https://www.new.example/l", "listing", page))).collect()
    assert row.url == "https://www.new.example/job/7"


def test_depth_bounds_the_walk(spark):
    listing = "<ul class='offers-list'><li><a href='/{}'>x</a></li><li><a href='/d{}'>x</a></li></ul>"
    pages = stored(spark, *((f"https://n.example/{i}", "listing", listing.format(i + 1, i)) for i in range(4)))
    seeds = spark.createDataFrame([("new", "https://n.example/0")], "provider string, url string")
    depth = {**{f"https://n.example/{i}": i for i in range(5)}, **{f"https://n.example/d{i}": i + 1 for i in range(4)}}
    for bound in (0, 1, 3, None):
        got = {r.url: r.depth for r in reachable_pages(pages, seeds, bound).collect()}
        assert got == {u: d for u, d in depth.items() if bound is None or d <= bound}


def test_json_ld_repeated_keys_and_nested_values(spark):
    texts = ['{"name": "a", "name": "b"}', '{"name": ["x", "y, ]"]}', '{"o": {"name": "in"}}', '{"name": {"k": 1}}',
             '{"name": "a"', '[{"name": 5}]']
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in table.select(jsonld_values(F.col("text"), ["name"])["name"]).collect()]
    assert got == ["b", '["x", "y, ]"]', "in", '{"k": 1}', "", "5"]
