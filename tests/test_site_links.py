"""Link rules of the fifteen sites on made-up listings, and a walk over them."""

import pytest

from jobfeed.operators.site_links import SITE_LINKS, site_links, walk_sites

# For each site and kind of response: how it was asked for, its body (all made up),
# the offers that it lists and the requests that follow.
NAV = "<nav><a href='/accueil'>Accueil</a><a class='pub' href='http://pub.example/x'>Pub</a></nav>"
ADSEARCH = SITE_LINKS["adsearch"].starts[0]
ACTUAL = "https://www.groupeactual.eu/offre-emploi"
ACTUAL_FORM = "_token=a%2Fb&limit=&order=&adresse=&google_adresse=&distance=30&remunerations=10000%3B100000&page="
KPMG = "https://kpmgfr.referrals.selectminds.com/etudiants/jobs/search"
GEZIM_ROW = "<div><div><div><div><div><div><h2><a href='{}'>x</a></h2></div></div></div></div></div></div>"

PAGES = [
    ("adsearch", 0, ADSEARCH, None, "<div class='a job__main'><p><a href='https://adsearch.fr/o/1'>x</a></p></div>",
     ["https://adsearch.fr/o/1"], [(ADSEARCH.replace("paged=1&", "paged=2&"), None)]),
    ("adsearch", 0, ADSEARCH.replace("paged=1&", "paged=9&"), None, "<p>Aucune offre</p>", [], []),
    ("carrefour", 0, "https://recrute.carrefour.fr/liste-des-offres", None,
     "<div class='job-offer-content'><a class='job-offer-desc-title' href='/offre/1-a'>x</a><a href='/offre/2'>y</a></div>"
     "<ul class='pagination'><li><a href='?page=1'>1</a><li class='next'><a href='?page=2'>2</a></ul>",
     ["https://recrute.carrefour.fr/offre/1-a"], [("https://recrute.carrefour.fr/liste-des-offres?page=2", None)]),
    ("emplois", 0, "https://emplois.lidl.fr/fr/Offres-d-emploi.htm", None,
     "<a class='link-vacancy' href='o1.htm'>x</a><nav class='pagination'><a rel='next' href='p2.htm'>a</a>"
     "<a rel='prev' href='p0.htm'>b</a><a rel='next' href='p3.htm'>c</a></nav>",
     ["https://emplois.lidl.fr/fr/o1.htm"], [("https://emplois.lidl.fr/fr/p2.htm", None), ("https://emplois.lidl.fr/fr/p3.htm", None)]),
    ("expectra", 0, "https://www.expectra.fr/recherche_offres/all/", None,
     "<ul><li class='item'><h2><a href='/offre/7/x'>x</a></h2><h3><a href='/agence'>y</a></h3></ul><a class='nextrandstad' href='2'>n</a>",
     ["https://www.expectra.fr/offre/7/x"], [("https://www.expectra.fr/recherche_offres/all/2", None)]),
    ("geny-interim", 0, "http://www.geny-interim.com/offres.html/", None,
     "<div class='featured-box'><div><div><div><a href='/o/1'>x</a></div></div></div></div>"
     "<a class='page' href='/p2'>2</a><a class='page' href='/p3'>3</a><a class='page' href='/p2'>Suivant</a>",
     ["http://www.geny-interim.com/o/1"], [("http://www.geny-interim.com/p2", None)]),
    ("gezim-fr", 0, "https://www.gezim.fr/toutes-les-offres//", None,
     f"<div class='list-offres'>{GEZIM_ROW.format('https://www.gezim.fr/o/1')}</div><a class='next page' href='/p/2'>n</a>",
     ["https://www.gezim.fr/o/1"], [("https://www.gezim.fr/p/2", None)]),
    ("groupe_adeva", 0, "https://www.groupe-adeva.fr/offres/rechercher/", None, "<form><input name='search'></form>",
     [], [("https://www.groupe-adeva.fr/offres/rechercher/", "search=&button=Rechercher")]),
    ("groupe_adeva", 1, "https://www.groupe-adeva.fr/offres/rechercher/", "search=&button=Rechercher",
     "<ul class='x-emploi-item-3'><li><a href='/o/é'>x</a></ul>", ["https://www.groupe-adeva.fr/o/é"], []),
    ("groupeactual", 0, ACTUAL + "?adresse=", None, "<meta name='csrf-token' content=' a/b '>", [], [(ACTUAL + "/search", ACTUAL_FORM + "1")]),
    ("groupeactual", 1, ACTUAL + "/search", ACTUAL_FORM + "9",
     """<div class='actual-shadow' onclick="document.location.href='https://www.groupeactual.eu/o/1?from=search'">x</div>""",
     ["https://www.groupeactual.eu/o/1"], [(ACTUAL + "/search", ACTUAL_FORM + "10")]),
    ("kpmgfr", 0, KPMG, None, f"<a class='job_link' href='{KPMG[:-7]}/o-1'>x</a>", [KPMG[:-7] + "/o-1"], [(KPMG + "/page2", None)]),
    ("kpmgfr", 0, KPMG + "/page2", None, "<a class='job_link' href='/o-2'>x</a>",
     ["https://kpmgfr.referrals.selectminds.com/o-2"], [(KPMG + "/page3", None)]),
    ("lejobadequat", 0, "https://www.lejobadequat.com/emplois", None,
     "<div class='blocAccrocheReassuranceWrapper_reassurance_count'><a href='#'><span> 31 </span></a></div>",
     [], [("https://www.lejobadequat.com/emplois/?fwp_load_more=2", None)]),
    ("lejobadequat", 1, "https://www.lejobadequat.com/emplois/?fwp_load_more=2", None,
     "<article class='job'><a href='/o/1'>x</a></article><article><a href='/blog'>y</a></article>",
     ["https://www.lejobadequat.com/o/1"], []),
    ("manpower", 0, "https://www.manpower.fr/offre-emploi?query=&idZone=7", None,
     "<ul class='criteria-list'><li><a href='/c/1'>a</a><li><a href='/c/2'>b</a></ul>",
     [], [("https://www.manpower.fr/c/1", None), ("https://www.manpower.fr/c/2", None)]),
    ("manpower", 1, "https://www.manpower.fr/c/1", None, "<a class='title-link' href='/o/1.html'>x</a>",
     ["https://www.manpower.fr/o/1.html"], []),
    ("mbda-system", 0, SITE_LINKS["mbda-system"].starts[0], None,
     "<table class='table'><tbody><tr><th><a href='/o/1'>x</a></th><td><a href='/t'>y</a></td></tr></tbody></table><a class='next' href='/jobs/2'>n</a>",
     ["https://www.mbda-systems.com/o/1"], [("https://www.mbda-systems.com/jobs/2", None)]),
    ("serva", 0, "http://www.servagroupe-emploi.fr/", None, "<a class='fancybox' href='o/1'>x</a>",
     ["http://www.servagroupe-emploi.fr/o/1"], []),
    ("sos_interim", 0, "http://www.sos-interim.fr/jobs-2/", None,
     "<div class='wpjb-column-title'><a href='/job/1'>x</a></div><a class='next' href='page/2/'>n</a>",
     ["http://www.sos-interim.fr/job/1/"], [("http://www.sos-interim.fr/jobs-2/page/2/", None)]),
    ("walterspeople", 0, "https://www.walterspeople.fr/offres-d-emploi.html?q=", None,
     "<div class='search-result'><div class='search-result-readmore'><a href='/o/1'>x</a></div></div>"
     "<div class='searchResults-pagination'><ul><li><a href='?p=0'>0</a><li class='is-active'><a href='?p=1'>1</a>"
     "<li><a href='?p=2'>2</a><li><a href='?p=3'>3</a></ul></div>",
     ["https://www.walterspeople.fr/o/1"], [("https://www.walterspeople.fr/offres-d-emploi.html?p=2", None)]),
]
SCHEMA = "method string, url string, form string, html string"


def stored(rows):
    return [("POST" if form else "GET", url, form, f"<html><body>{NAV}{body}</body></html>") for url, form, body in rows]


@pytest.fixture(scope="module")
def found(spark):
    pages = [("http://other.example/", None, "<a class='next' href='/x'>x</a>")] + [p[2:5] for p in PAGES]
    table = spark.createDataFrame(stored(pages) + [("GET", KPMG + "/page8", None, None)], SCHEMA)
    return site_links(table).collect()


@pytest.mark.parametrize("page", PAGES, ids=lambda p: f"{p[0]}-{p[1]}")
def test_listing_gives_its_offers_and_next_requests(found, page):
    site, response, url, form, _, offers, follow = page
    own = [r for r in found if (r.site, r.response, r.url, r.form) == (site, response, url, form)]
    assert sorted(r.target_url for r in own if r.kind == "offer") == offers
    assert sorted((r.target_url, r.target_form) for r in own if r.kind == "page") == follow
    then = SITE_LINKS[site].responses[response].then
    assert all((r.target_response, r.target_method) == (then, "POST" if r.target_form else "GET") for r in own if r.kind == "page")


def test_every_site_is_covered():
    assert {(p[0], p[1]) for p in PAGES} == {(n, i) for n, s in SITE_LINKS.items() for i in range(len(s.responses))}


def test_walk_follows_requests_whose_method_url_and_form_match(spark):
    job = "<a class='job_link' href='/{}'>x</a>"
    token = "<meta name='csrf-token' content='t'>"
    shadow = "<div class='actual-shadow' onclick=\"document.location.href='/{}'\">x</div>"
    form = lambda page: ACTUAL_FORM.replace("a%2Fb", "t") + str(page)
    pages = [(KPMG, None, job.format("k1") + job.format("k1"))]
    pages += [(f"{KPMG}/page{n}", None, job.format(f"k{n}")) for n in [*range(2, 9), 10]]  # no page 9
    pages += [(ACTUAL + "?adresse=", None, token), (ACTUAL + "/search", form(1), shadow.format("a1")),
              (ACTUAL + "/search", form(2), shadow.format("a2")), (ACTUAL + "/search", ACTUAL_FORM + "3", shadow.format("a3"))]
    got = walk_sites(spark.createDataFrame(stored(pages), SCHEMA)).collect()
    assert sorted(r.url.rpartition("/")[2] for r in got) == ["a1", "a2"] + [f"k{n}" for n in range(1, 9)]
    assert {r.listing_url for r in got if r.url.endswith(("k1", "k2"))} == {KPMG, KPMG + "/page2"}
