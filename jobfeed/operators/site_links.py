"""How fifteen job sites list their offers, as data, and a walk by these rules.

A site is its start requests and one or two kinds of response.  Each kind says
where offer addresses stand and which request follows.  ``walk_sites`` reads all
stored pages once, then follows the requests from the start on keys alone.  To add
a site, pass an entry of your own.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.functions.text import ustrip
from jobfeed.functions.urls import resolve_url, strip_query, url_host
from jobfeed.functions.xpaths import has_class, xall, xstr
from jobfeed.operators.links import ONCLICK_URL, pages_from_total, request_identity
from jobfeed.operators.parse import parse_pages, spread_for_parsing
from jobfeed.operators.reach import least_depths
from jobfeed.session import shared_dir


class Links(NamedTuple):
    """Follow links of the page: the first one, all, or those that stand there more than once."""

    path: str
    which: str = "first"


class Count(NamedTuple):
    """Ask for the next page number, which stands after this mark in the request, while pages hold offers."""

    mark: str


class Ask(NamedTuple):
    """Send a new request, with a value of the page at ``{}``; an address left empty is the page's own."""

    url: str = ""
    form: str | None = None
    value: str = ""
    page_size: int = 0  # the value is a number of offers, and what is asked for a number of pages


class Response(NamedTuple):
    """Where a response holds offer addresses, what is added to them, and what follows."""

    offers: str = ""
    ending: str = ""
    follow: Links | Count | Ask | None = None
    then: int = 0  # the kind of response that the followed requests get


class SiteLinks(NamedTuple):
    starts: list[str]
    responses: list[Response]


def _link(*steps: str) -> str:
    return "//" + "//".join(steps) + "/@href"


def _of(tag: str, *names: str) -> str:
    return f"{tag}[{' and '.join(has_class(name) for name in names)}]"


_NEXT = Links(_link(_of("*", "next")))
_KPMG = "https://kpmgfr.referrals.selectminds.com/{}/jobs/search"

SITE_LINKS = {
    "adsearch": SiteLinks(
        ["https://adsearch.fr/wordpress/wp-admin/admin-ajax.php"
         "?paged=1&ajax=1&nonce=1b51acf310&action=adsearch_json&request=get_jobs"],
        [Response(_link(_of("div", "job__main"), "a"), follow=Count("paged="))]),
    "carrefour": SiteLinks(
        ["https://recrute.carrefour.fr/liste-des-offres"],
        [Response(_link(_of("div", "job-offer-content"), _of("a", "job-offer-desc-title")),
                  follow=Links(_link(_of("ul", "pagination"), _of("li", "next"), "a")))]),
    "emplois": SiteLinks(
        ["https://emplois.lidl.fr/fr/Offres-d-emploi.htm"],
        [Response(_link(_of("a", "link-vacancy")), follow=Links(_link(_of("nav", "pagination"), "a[@rel='next']"), "all"))]),
    "expectra": SiteLinks(
        ["https://www.expectra.fr/recherche_offres/all/"],
        [Response(_link(_of("li", "item"), "h2", "a"), follow=Links(_link(_of("a", "nextrandstad"))))]),
    "geny-interim": SiteLinks(
        ["http://www.geny-interim.com/offres.html/"],
        [Response(_link(_of("div", "featured-box") + "/div/div/div/a"), follow=Links(_link(_of("a", "page")), "repeated"))]),
    "gezim-fr": SiteLinks(
        ["https://www.gezim.fr/toutes-les-offres//"],
        [Response(_link(_of("*", "list-offres") + "/div/div/div/div/div/div/h2/a"), follow=_NEXT)]),
    "groupe_adeva": SiteLinks(
        ["https://www.groupe-adeva.fr/offres/rechercher/"],
        [Response(follow=Ask(form="search=&button=Rechercher"), then=1),
         Response(_link("ul[contains(@class, 'emploi-item')]", "a"))]),
    "groupeactual": SiteLinks(
        ["https://www.groupeactual.eu/offre-emploi?adresse="],
        [Response(follow=Ask("https://www.groupeactual.eu/offre-emploi/search",
                             "_token={}&limit=&order=&adresse=&google_adresse=&distance=30"
                             "&remunerations=10000%3B100000&page=1", "//meta[@name='csrf-token']/@content"), then=1),
         Response(f"//{_of('div', 'actual-shadow')}/@onclick", follow=Count("&page="), then=1)]),
    "kpmgfr": SiteLinks(
        [_KPMG.format(group) for group in ("etudiants", "jeunesdiplomes", "experimentes")],
        [Response(_link(_of("a", "job_link")), follow=Count("/page"))]),
    "lejobadequat": SiteLinks(
        ["https://www.lejobadequat.com/emplois"],
        [Response(follow=Ask("https://www.lejobadequat.com/emplois/?fwp_load_more={}", value="//" + "//".join(
            [_of("div", "blocAccrocheReassuranceWrapper_reassurance_count"), "a", "span"]), page_size=12), then=1),
         Response(_link(_of("article", "job"), "a"))]),
    "manpower": SiteLinks(
        [f"https://www.manpower.fr/offre-emploi?query=&idZone={zone}" for zone in range(1, 99)],
        [Response(follow=Links("//ul[@class='criteria-list']//a/@href", "all"), then=1),
         Response("//a[@class='title-link']/@href")]),
    "mbda-system": SiteLinks(
        ["https://www.mbda-systems.com/jobs/"
         "?gestmax%5Bvac_sector%5D=&gestmax%5Bvac_localisation%5D=&gestmax%5Bvac_job_type%5D="],
        [Response(_link(_of("*", "table") + "/tbody/tr/th/a"), follow=_NEXT)]),
    "serva": SiteLinks(["http://www.servagroupe-emploi.fr/"], [Response(_link(_of("a", "fancybox")))]),
    "sos_interim": SiteLinks(
        ["http://www.sos-interim.fr/jobs-2/"],
        [Response(_link(_of("*", "wpjb-column-title") + "/a"), ending="/", follow=_NEXT)]),
    "walterspeople": SiteLinks(
        ["https://www.walterspeople.fr/offres-d-emploi.html?q="],
        [Response(_link(_of("div", "search-result"), _of("div", "search-result-readmore"), "a"),
                  follow=Links(_link(_of("div", "searchResults-pagination"),
                                     f"li[preceding-sibling::*[1][self::li and {has_class('is-active')}]]", "a")))]),
}


def _request(method: str | Column, url: Column, form: Column | None = None) -> Column:
    method = F.lit(method) if isinstance(method, str) else method
    form = F.lit(None).cast("string") if form is None else form
    return F.struct(method.alias("method"), url.alias("url"), form.alias("form"))


def _offers(response: Response) -> Column:
    """Offer addresses as the page has them; of handlers, the address that they assign."""
    found = xall(F.col("xml"), response.offers) if response.offers else F.array().cast("array<string>")
    if response.offers.endswith("@onclick"):
        found = F.filter(F.transform(found, lambda h: strip_query(F.regexp_extract(h, ONCLICK_URL, 1))), lambda u: u != "")
    return found


def _linked(links: Links) -> Column:
    found = xall(F.col("xml"), links.path)
    if links.which == "first":
        found = F.slice(found, 1, 1)
    if links.which == "repeated":
        found = F.filter(found, lambda h: F.size(F.filter(found, lambda other: other == h)) > 1)
    return F.transform(F.array_distinct(found), lambda h: _request("GET", h))


def _counted(count: Count) -> Column:
    """The same request for the next page; one without a number asked for the first."""
    number = rf"(\Q{count.mark}\E)([0-9]+)"

    def raised(text: Column) -> Column:
        following = F.regexp_extract(text, number, 2).cast("long") + 1
        return F.when(text.rlike(number), F.regexp_replace(text, number, F.concat(F.lit("$1"), following.cast("string"))))
    url, form = raised(F.col("url")), raised(F.col("form"))
    url = F.when(url.isNull() & form.isNull(), F.concat("url", F.lit(count.mark + "2"))).otherwise(F.coalesce(url, "url"))
    return F.array(_request(F.col("method"), url, F.coalesce(form, "form")))


def _asked(ask: Ask) -> Column:
    """A request with the page's value in it; none where the page lacks the value."""
    value = ustrip(xstr(F.col("xml"), ask.value)) if ask.value else F.lit("-")
    if ask.page_size:
        value = F.coalesce(pages_from_total(value.try_cast("int"), F.lit(ask.page_size))[0].cast("string"), F.lit(""))
    url, form = (None if text is None else F.replace(F.lit(text), F.lit("{}"), F.url_encode(value))
                 for text in (ask.url, ask.form))
    return F.filter(F.array(_request("GET" if ask.form is None else "POST", url, form)), lambda _: value != "")


def _follow(response: Response) -> Column:
    follow = response.follow
    if follow is None:
        return F.array().cast("array<struct<method:string,url:string,form:string>>")
    if isinstance(follow, Count):
        return F.when(F.size(_offers(response)) > 0, _counted(follow))
    return _linked(follow) if isinstance(follow, Links) else _asked(follow)


def site_links(pages: DataFrame, sites: dict[str, SiteLinks] = SITE_LINKS) -> DataFrame:
    """What every stored page (method, url, form, html) links to by its site's rules.

    Returns site, response (its number), method, url and form of the page, and
    of each target kind (``offer`` or ``page``), target_response, target_method,
    target_url (absolute) and target_form.  A page is read once for each kind of
    response that its site has, as only a walk can tell which it is.  Pages of
    other hosts and those without html give no rows.
    """
    hosts = {name: urlsplit(site.starts[0]).hostname for name, site in sites.items()}
    site = F.coalesce(*[F.when(url_host(F.col("url")) == host, F.lit(name)) for name, host in hosts.items()])
    docs = pages.where(F.col("html").isNotNull()).select("method", "url", "form", "html", site.alias("site"))
    docs = parse_pages(spread_for_parsing(docs.where(F.col("site").isNotNull()), "url"))

    def by_rule(value: Callable[[Response], Column]) -> Column:
        return F.coalesce(*[F.when((F.col("site") == name) & (F.col("response") == i), value(response))
                            for name, site in sites.items() for i, response in enumerate(site.responses)])
    numbers = F.coalesce(*[F.when(F.col("site") == name, F.sequence(F.lit(0), F.lit(len(site.responses) - 1)))
                           for name, site in sites.items()])
    docs = docs.select("site", "method", "url", "form", "xml", F.explode(numbers).alias("response"))
    offers = F.transform(by_rule(_offers), lambda o: F.struct(F.lit("offer").alias("kind"), _request("GET", o).alias("request")))
    follow = F.transform(by_rule(_follow), lambda r: F.struct(F.lit("page").alias("kind"), r.alias("request")))
    none = F.array().cast("array<struct<kind:string,request:struct<method:string,url:string,form:string>>>")
    found = docs.select("site", "response", "method", "url", "form",
                        F.explode(F.concat(F.coalesce(offers, none), F.coalesce(follow, none))).alias("to"))
    is_offer = F.col("to.kind") == "offer"
    ending = F.when(is_offer, by_rule(lambda r: F.lit(r.ending))).otherwise("")
    return found.select("site", "response", "method", "url", "form", F.col("to.kind").alias("kind"),
                        F.when(~is_offer, by_rule(lambda r: F.lit(r.then))).alias("target_response"),
                        F.col("to.request.method").alias("target_method"),
                        F.concat(resolve_url(F.col("url"), F.col("to.request.url")), ending).alias("target_url"),
                        F.col("to.request.form").alias("target_form"))


def _node(response: str, method: str, url: str, form: str) -> Column:
    """One text for a request and the kind of response that it gets."""
    return F.concat_ws("\n", "site", response, *request_identity(F.col(method), F.col(url), F.col(form)))


def walk_sites(pages: DataFrame, sites: dict[str, SiteLinks] = SITE_LINKS) -> DataFrame:
    """Every offer that the sites' start requests lead to, over stored pages (method, url, form, html).

    A request gets a page only if method, url and form fields all match.
    Returns site, url and listing_url (the smallest, if several pages link the
    offer), one row for each offer address.
    """
    shared_dir(pages.sparkSession)
    found = site_links(pages, sites).withColumns({
        "src": _node("response", "method", "url", "form"),
        "dst": _node("target_response", "target_method", "target_url", "target_form")}).checkpoint()
    known = found.select(F.col("src").alias("dst")).distinct()
    links = found.where("kind = 'page'").join(known, "dst", "left_semi")
    starts = pages.sparkSession.createDataFrame(
        [(name, 0, "GET", url, None) for name, site in sites.items() for url in site.starts],
        "site string, response int, method string, url string, form string")
    reached = least_depths(starts.select(_node("response", "method", "url", "form").alias("node"), F.col("site").alias("label")), links)
    offers = found.where("kind = 'offer'").join(reached.select(F.col("node").alias("src")), "src", "left_semi")
    return offers.groupBy("site", F.col("target_url").alias("url")).agg(F.min("url").alias("listing_url"))
