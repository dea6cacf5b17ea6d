"""Column rules checked on fixed cases and against plain-Python versions of
the same rules over many generated strings (one Spark job per batch)."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobfeed.functions.contract import CONTRACT_KEYWORDS, normalize_contract, normalize_job_kind
from jobfeed.functions.dates import (parse_iso_date, parse_named_month_date, parse_numeric_date,
                                     pick_date)
from jobfeed.functions.text import (UNICODE_SPACES, after_first, after_last, before_first,
                                    collapse_spaces, html_to_text, split_on_word, ustrip)
from jobfeed.functions.urls import canonical_url, resolve_url, strip_query, url_host

UTC = dt.timezone.utc


def values_of(spark, rule, inputs, dtype=T.StringType()):
    """``rule`` applied to each input value, in input order."""
    rows = [(i, v) for i, v in enumerate(inputs)]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("i", T.IntegerType()),
                                                   T.StructField("v", dtype)]))
    out = df.select("i", rule(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in out]


def midnight(y, m, d):
    return dt.datetime(y, m, d)


# -- plain-Python versions of the rules ---------------------------------------

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _afold(s: str) -> str:
    return s.translate(_ASCII_LOWER)


def contract_by_hand(s):
    if not s:
        return "CDI"
    folded = _afold(s)
    for pos in range(len(s)):
        for kw in CONTRACT_KEYWORDS:
            if folded.startswith(_afold(kw), pos):
                hit = s[pos:pos + len(kw)]
                if _afold(kw) in ("alternance - apprentissage", "alternance", "apprentissage"):
                    return "Alternance - Apprentissage"
                if _afold(kw) in ("interim", "intérim"):
                    return "Interim"
                return hit
    return "CDI"


def job_kind_by_hand(s):
    if s is None:
        return "Temps plein"
    folded = _afold(s)
    for i in range(1, len(s)):
        if s[i - 1] in " \t\n\x0b\x0c\r" and folded.startswith("partiel", i):
            return "Temps partiel"
    return "Temps plein"


def html_to_text_by_hand(s):
    """The four steps as separate passes over the text, scanning by hand."""
    if s is None:
        return None
    s = re.sub(r"[ \t\n\x0b\x0c\r]+", " ", s)
    out, i = [], 0
    while i < len(s):  # line-break tags
        end = s.find(">", i + 1) if s[i] == "<" else -1
        if end > i:
            name = re.split(r"[ /]", s[i + 1:end], maxsplit=1)[0]
            lname = _afold(name)
            if lname.startswith(("br", "p", "tr", "li")) or (len(lname) >= 2 and lname[0] == "h" and lname[1] in "0123456789"):
                out.append("\n")
                i = end + 1
                continue
        out.append(s[i])
        i += 1
    s, out, i = "".join(out), [], 0
    while i < len(s):  # every other tag
        end = s.find(">", i + 1) if s[i] == "<" else -1
        if end > i + 1:
            i = end + 1
            continue
        out.append(s[i])
        i += 1
    return "".join(out).strip(UNICODE_SPACES)


# -- contract kind ---------------------------------------------------------------

CONTRACT_CASES = [
    (None, "CDI"), ("", "CDI"), ("CDIC", "CDI"), ("CDI intérimaire", "CDI"), ("INTÉRIM", "CDI"),
    ("Stagiaire", "CDI"), ("Independant", "CDI"), ("CDD 6 mois", "CDD"), ("Mission intérim", "Interim"),
    ("INTERIM", "Interim"), ("Stage puis CDI", "Stage"), ("apprentissage", "Alternance - Apprentissage"),
    ("Alternance - Apprentissage", "Alternance - Apprentissage"), ("ALTERNANCE", "Alternance - Apprentissage"),
    ("Dès janvier, CDD", "vie"), ("cdd", "cdd"), ("Intermittent", "Intermittent"),
    ("Indépendant", "Indépendant"), ("   ", "CDI"), ("Fonction PUBLIQUE territoriale", "Fonction PUBLIQUE"),
    ("extra", "extra"), ("saisonnier été", "saisonnier"),
]


def test_contract_cases(spark):
    got = values_of(spark, normalize_contract, [c for c, _ in CONTRACT_CASES])
    assert got == [want for _, want in CONTRACT_CASES]


def test_contract_matches_hand_rule_and_is_idempotent(spark):
    rng = random.Random(7)
    pieces = CONTRACT_KEYWORDS + ["cdi", "intérim", "INTÉRIM", "vie", "ViE", "alter", "nance", "stag", " ",
                                  "é", "É", "x", "-", "Apprenti", "ssage", "\xa0", "CD", "I", "D"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) for _ in range(400)]
    once = values_of(spark, normalize_contract, texts)
    assert once == [contract_by_hand(t) for t in texts]
    assert values_of(spark, normalize_contract, once) == once


# -- job kind -----------------------------------------------------------------------

JOB_KIND_CASES = [
    ("Temps partiel", "Temps partiel"), ("TEMPS  PARTIEL", "Temps partiel"), (None, "Temps plein"),
    ("", "Temps plein"), ("Partiel", "Temps plein"), ("CDI-Partiel", "Temps plein"),
    ("Temps\xa0partiel", "Temps plein"), ("Temps\tpartielle", "Temps partiel"), ("Temps plein", "Temps plein"),
]


def test_job_kind_cases(spark):
    got = values_of(spark, normalize_job_kind, [c for c, _ in JOB_KIND_CASES])
    assert got == [want for _, want in JOB_KIND_CASES]


def test_job_kind_matches_hand_rule(spark):
    rng = random.Random(11)
    pieces = ["partiel", "PARTIEL", "Partiel", " ", "\t", "\xa0", "-", "temps", "plein", "x", "\n"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) for _ in range(300)]
    assert values_of(spark, normalize_job_kind, texts) == [job_kind_by_hand(t) for t in texts]


# -- html to text -------------------------------------------------------------------

HTML_CASES = [
    ("<h2>Poste</h2><p>Un  deux</p>", "Poste\nUn deux"),
    ("<ul><li>a</li> <li>b</li></ul>", "a \nb"),
    ("<p>a</p><br><p>b</p>", "a\n\nb"),
    ("<tr><td>a</td><td>b</td></tr>", "ab"),
    ("a<pre>b</pre>", "a\nb"),  # a name that starts with p is enough
    ("a<PARAM x>b<track>c<link/>d<span>e</link>", "a\nb\nc\nde"),
    ("a<P class='x'>b<BR/>c", "a\nb\nc"),
    ("<h10>x</h10><hr>y", "xy"),
    ("<p>R&amp;D</p>", "R&amp;D"),
    ("<script>x=1</script>a", "x=1a"),
    ("a<!-- b > c -->d", "a c -->d"),
    ("", ""),
    (None, None),
    ("\xa0 <p> a \n\t b </p> 　", "a b"),
    ("a < b", "a < b"),
]


def test_html_to_text_cases(spark):
    inputs = [c for c, _ in HTML_CASES]
    assert values_of(spark, html_to_text, inputs) == [w for _, w in HTML_CASES]


def test_html_to_text_matches_hand_rule(spark):
    rng = random.Random(3)
    pieces = ["<p>", "</p>", "<P class=x>", "<br/>", "<BR>", "<pre>", "<param a>", "<h2>", "<h10 a>", "<hr>",
              "<li>", "</li>", "<tr >", "<track>", "<!-- c -->", "<!--", "-->", " ", "\t\n", "\xa0", "a", "é",
              "&amp;", "<", ">", "<>", "<p", "x", " ", "<td>", "<br\t/>"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(500)]
    assert values_of(spark, html_to_text, texts) == [html_to_text_by_hand(t) for t in texts]


# -- whitespace and cuts -------------------------------------------------------------

def test_strip_and_collapse(spark):
    texts = [None, "", " a ", "\xa0a b　", "a \t\n b", "\x1ca\x1f", "a\xa0\xa0b"]
    assert values_of(spark, ustrip, texts) == [None, "", "a", "a b", "a \t\n b", "a", "a\xa0\xa0b"]
    collapsed = values_of(spark, collapse_spaces, texts)
    assert collapsed == [None, "", "a", "a b", "a b", "a", "a b"]
    assert values_of(spark, collapse_spaces, collapsed) == collapsed


def test_cuts(spark):
    texts = [None, "", "Lyon (69)", "Lyon", "a:b:c", "(x)"]
    assert values_of(spark, lambda c: before_first(c, "("), texts) == [None, "", "Lyon ", "Lyon", "a:b:c", ""]
    assert values_of(spark, lambda c: after_last(c, ":"), texts) == [None, "", "Lyon (69)", "Lyon", "c", "(x)"]
    assert values_of(spark, lambda c: after_first(c, ":"), texts) == [None, "", "Lyon (69)", "Lyon", "b:c", "(x)"]


def test_split_on_word_keeps_words_that_contain_it(spark):
    texts = ["Publié le 12 juillet 2020", "juillet 2020", "le 3 mai", "lecture le x"]
    assert values_of(spark, lambda c: split_on_word(c, "le"), texts) == [
        " 12 juillet 2020", "juillet 2020", " 3 mai", " x"]


# -- dates ------------------------------------------------------------------------------

def test_numeric_dates(spark):
    texts = ["5/4/2019", "31/02/2019", " 05/04/2019\xa0", "hier", "", None, "5/4/19", "2019-04-05"]
    got = values_of(spark, lambda c: parse_numeric_date(c, "d/M/yyyy"), texts)
    assert got == [midnight(2019, 4, 5), None, midnight(2019, 4, 5), None, None, None, None, None]


def test_two_digit_years(spark):
    texts = ["01/01/68", "01/01/69", "31/12/99", "29/02/00", "1/1/20"]
    got = values_of(spark, lambda c: parse_numeric_date(c, "dd/MM/yy"), texts)
    assert got == [midnight(2068, 1, 1), midnight(1969, 1, 1), midnight(1999, 12, 31), midnight(2000, 2, 29), None]


def test_iso_dates(spark):
    texts = ["2026-01-15T08:00:00+01:00", "2026-01-15", "2026-02-30", "15/01/2026", ""]
    got = values_of(spark, parse_iso_date, texts)
    assert got == [midnight(2026, 1, 15), midnight(2026, 1, 15), None, None, None]


def test_named_month_dates(spark):
    fetched = dt.datetime(2026, 1, 20, 10, 30)
    rows = ["17 avril 2019", "hier", "Publié le 3 Décembre 2020", "31 février 2020", "1 May 2021", None,
            "2020", "le 5 JUILLET 2021 et 6 août 2021", "12  janvier\t2024"]
    df = spark.createDataFrame([(i, r, fetched) for i, r in enumerate(rows)], "i int, v string, f timestamp")
    got = [r[0] for r in df.orderBy("i").select(parse_named_month_date(F.col("v"), F.col("f"))).collect()]
    assert got == [midnight(2019, 4, 17), fetched, midnight(2020, 12, 3), None, midnight(2021, 5, 1), fetched,
                   None, midnight(2021, 7, 5), midnight(2024, 1, 12)]


def test_pick_date(spark):
    fetched = dt.datetime(2026, 1, 20, 10, 30)
    lists = [["Vente", " ", "17.04.2019"], ["x"], [], ["31/02/2019", "01/03/2019"], [" 5/4/2019 ", "6/4/2019"],
             None]
    df = spark.createDataFrame([(i, v, fetched) for i, v in enumerate(lists)], "i int, v array<string>, f timestamp")
    got = [r[0] for r in df.orderBy("i").select(pick_date(F.col("v"), F.col("f"))).collect()]
    assert got == [midnight(2019, 4, 17), fetched, fetched, midnight(2019, 3, 1), midnight(2019, 4, 5), fetched]


# -- urls -------------------------------------------------------------------------------

# RFC 3986 section 5.4: reference resolution examples against one base.
RFC_BASE = "http://a/b/c/d;p?q"
RFC_CASES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g",
    "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q#s",
    "g#s": "http://a/b/c/g#s", "g?y#s": "http://a/b/c/g?y#s", ";x": "http://a/b/c/;x",
    "g;x": "http://a/b/c/g;x", "g;x?y#s": "http://a/b/c/g;x?y#s", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/",
    "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/",
    "../../": "http://a/", "../../g": "http://a/g", "../../../g": "http://a/g", "../../../../g": "http://a/g",
    "/./g": "http://a/g", "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g",
    "g..": "http://a/b/c/g..", "..g": "http://a/b/c/..g", "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/",
    "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h", "g;x=1/./y": "http://a/b/c/g;x=1/y",
    "g;x=1/../y": "http://a/b/c/y", "g?y/./x": "http://a/b/c/g?y/./x", "g#s/../x": "http://a/b/c/g#s/../x",
}


def test_resolve_url_rfc_examples(spark):
    refs = list(RFC_CASES)
    df = spark.createDataFrame([(i, RFC_BASE, r) for i, r in enumerate(refs)], "i int, b string, r string")
    got = [r[0] for r in df.orderBy("i").select(resolve_url(F.col("b"), F.col("r"))).collect()]
    assert got == [RFC_CASES[r] for r in refs]


def test_resolve_url_nulls_and_host_base(spark):
    df = spark.createDataFrame([(0, "https://x.example", "offre/1"), (1, None, "a"), (2, "https://x.example/a", None)],
                               "i int, b string, r string")
    got = [r[0] for r in df.orderBy("i").select(resolve_url(F.col("b"), F.col("r"))).collect()]
    assert got == ["https://x.example/offre/1", None, None]


def test_hosts_queries_and_canonical_form(spark):
    urls = ["https://User@WWW.Site.example:8080/a?b=1#f", "/relative/only", None, "http://x.example"]
    assert values_of(spark, url_host, urls) == ["www.site.example", None, None, "x.example"]
    assert values_of(spark, strip_query, urls) == ["https://User@WWW.Site.example:8080/a", "/relative/only", None,
                                                   "http://x.example"]
    canon = ["https://x.example/p?b=2&a=1&a=0#frag", "https://x.example/p", "https://x.example/p?", "https://x.example/p?z&y="]
    assert values_of(spark, canonical_url, canon) == [
        "https://x.example/p?a=0&a=1&b=2", "https://x.example/p", "https://x.example/p?", "https://x.example/p?y=&z"]


@pytest.mark.parametrize("text,want", [
    ('{"datePosted": "2026-01-02", "name": "A \\"B\\" C"}', ("2026-01-02", 'A "B" C')),
    ('{"hiringOrganization": {"name": "Outer"}, "name": "Last"}', ("", "Last")),
    ('{"description": "name: \\"x\\"", "datePosted":"2026-02-03"}', ("2026-02-03", "")),
    ('not json {"name": "x"}', ("", "")),
    ('{"name": "x"} and more', ("", "")),
    ('{"name": "x"}, {"name": "y"}', ("", "")),
    ('{"name": "x"}],[{"name": "y"}', ("", "")),
    ('{"name": "x", }', ("", "")),
    ('{"datePosted": null, "name": [{"name": "py", "of": [{"a": ["]"]}, 1.50]}, 2], "z": 3}', ("", "py")),
    ('{"name": "x", "datePosted": [{"of": [{"a": ["]"]}, 1.50]}, 2], "z": 3}', ('[{"of": [{"a": ["]"]}, 1.50]}, 2]', "x")),
    ('{"datePosted": -1.50, "name": {}, "a": "name"}', ("-1.50", "{}")),
    ('{"text": "' + 'é\\n\\"name\\": ' * 40_000 + '", "name": "' + "a\\n" * 40_000 + '"}', ("", "a\n" * 40_000)),
    (None, ("", "")),
])
def test_jsonld_values(spark, text, want):
    from jobfeed.functions.jsonld import jsonld_values
    df = spark.createDataFrame([(text,)], "s string")
    v = jsonld_values(F.col("s"), ["datePosted", "name"])
    got = df.select(v["datePosted"], v["name"]).first()
    assert tuple(got) == want
