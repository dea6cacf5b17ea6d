"""Fifteen job sites, each read by a layout that is nothing but rules.

A site is its host, a rule for each offer field, and whether its contract
names are brought to common ones.  To add a site, add an entry, or pass a
layout of your own to ``extract_offers``.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jobfeed.functions.xpaths import first_text_contains, has_class
from jobfeed.operators.extract import PAGE_URL, Rule, extract_offers, layout_of

BEFORE_BRACKET = r"([^(]*)"
AFTER_LAST_DASH = r"([^-]*)$"
LAST_SEGMENT = r"([^/]+)/*$"

NEXT_TEXT = "following-sibling::text()[1]"
NEXT_SPAN = "following-sibling::span[1]"
NEXT_CELL = "following-sibling::td[1]"


class Site(NamedTuple):
    host: str
    rules: dict[str, Rule]
    normalise: bool = True


def _by_class(tag: str, name: str) -> str:
    return f"//{tag}[{has_class(name)}]"


def _labelled(tag: str, label: str, value: str) -> str:
    """The value that stands by an element whose first text holds the label."""
    return f"//{tag}[{first_text_contains(label)}]/{value}"


def _icon_text(holder: str, icon: str) -> str:
    return f"{holder}//i[{icon}]/{NEXT_TEXT}"


def _item(tag: str, number: int) -> str:
    """A child of this tag that is its parent's n-th element."""
    return f"*[{number}][self::{tag}]"


_AD_HEADER = _by_class("header", "page__content__main__desc__header")
_LIDL_BOX = _by_class("section", "apply-online-box") + _by_class("div", "inner")
_LIDL_PAGE = _by_class("section", "vacancy-page")
_GENY = _by_class("*", "two-thirds") + "/div/div/div"
_ADEVA = "//div[@id='emploi-header']"
_ACTUAL = "//p[contains(@class, 'hero-details')]/span"
_ADEQUAT = _by_class("div", "pageHeader_secteur")
_ADEQUAT_META = f"{_ADEQUAT}/following-sibling::div[contains(@class, 'job_meta')]"
_COLUMN_ITEMS = f"{_by_class('*', 'col-md-8')}/{_item('ul', 1)}/li"
_GEZIM_ITEMS = f"{_by_class('*', 'info')}/{_item('ul', 1)}/li"


def _walters(name: str) -> str:
    return _by_class("p", f"job-advert-attribute-{name}") + _by_class("span", "job-advert-attribute-value")


def _manpower(label: str) -> Rule:
    return Rule(_labelled("b", label, "../text()[normalize-space()]"), one_line=True)


SITES = {
    "adsearch": Site("adsearch.fr", {
        "title": Rule(_by_class("h1", "page__content__main__desc__header__title")),
        "date": Rule(f"//div[@class='page__content__main__desc__header__date']/span/{NEXT_TEXT}", date_format="written"),
        "contractKind": Rule(_AD_HEADER + _labelled("span", "Type de contrat", NEXT_SPAN)),
        "location": Rule(_AD_HEADER + _labelled("span", "Lieu de travail", NEXT_SPAN), pattern=BEFORE_BRACKET),
        "reference": Rule(_AD_HEADER + _labelled("span", "Référence de l'offre", NEXT_SPAN), pattern=r"^\s*(?:Ref)?(.*)"),
        "remuneration": Rule(_AD_HEADER + _labelled("span", "Salaire", NEXT_SPAN)),
        "description": Rule(_by_class("div", "page__content__main__desc__inner"), "all"),
    }),
    "carrefour": Site("recrute.carrefour.fr", {
        "title": Rule(_by_class("h1", "job-offer-intro-title")),
        "date": Rule(_labelled("div", "Publiée le", "span[@class='label-desc-txt']"), date_format="d/M/yy"),
        "contractKind": Rule(_by_class("div", "contrat-type") + _by_class("span", "type-txt")),
        "jobKind": Rule(_by_class("div", "contrat-type") + _by_class("span", "type-txt")),
        "location": Rule(_by_class("div", "contrat-place") + _by_class("span", "type-txt-place")),
        "reference": Rule(PAGE_URL, pattern=r"/offre/([^-]*)"),
        "company": Rule("//section[@id='job-place']" + _by_class("h1", "article-title")),
        "description": Rule(_by_class("div", "desc-content"), "all"),
    }),
    "emplois": Site("emplois.lidl.fr", {
        "title": Rule(_LIDL_BOX + "//h1", one_line=True),
        "date": Rule(_LIDL_BOX + "/ul/li", "all"),
        "sector": Rule(_LIDL_BOX + "/ul/li", 2),
        "contractKind": Rule(_LIDL_BOX + _labelled("td", "Type de contrat:", NEXT_CELL)),
        "location": Rule(_LIDL_BOX + _labelled("td", "Lieu:", NEXT_CELL)),
        "reference": Rule(_LIDL_BOX + _labelled("td", "Référence de l'offre:", NEXT_CELL)),
        "company": Rule("", default="emplois.lidl.fr"),
        "description": Rule(f"({_LIDL_PAGE}{_by_class('div', 'vacancy-features')}//ul//li"
                            f" | {_LIDL_PAGE}{_by_class('div', 'inner')}/p)", "all"),
    }),
    "expectra": Site("www.expectra.fr", {
        "title": Rule(_by_class("div", "offer-title") + "//h1"),
        "date": Rule(_labelled("p", "publiée", "."), date_format="written"),
        "contractKind": Rule(_labelled("*", "Type du contrat", NEXT_TEXT)),
        "location": Rule(_labelled("*", "Lieu de travail", NEXT_TEXT), pattern=BEFORE_BRACKET),
        "sector": Rule(_labelled("*", "Secteur ", NEXT_TEXT)),
        "remuneration": Rule("//div[@class='offer-resume']" + _labelled("*", "Salaire", NEXT_TEXT)),
        "reference": Rule(PAGE_URL, pattern=r"/offre/([^/]*)"),
        "company": Rule(_by_class("*", "widget-offer-agency") + "//h2"),
        "description": Rule(_by_class("div", "offer-rte"), "all"),
    }),
    "geny-interim": Site("www.geny-interim.com", {
        "title": Rule(_GENY + "/h1"),
        "date": Rule(_labelled("*", "Date de", "following-sibling::dd[1]"), date_format="written"),
        "contractKind": Rule(_labelled("*", "Contrat ", "following-sibling::dd[1]")),
        "location": Rule(_labelled("*", "Lieu", "following-sibling::dd[1]")),
        "sector": Rule(_labelled("*", "Secteur d'activit", "following-sibling::dd[1]")),
        "remuneration": Rule(f"{_by_class('*', 'shortcode-unorderedlist')}/dl/{_item('dd', 14)}"),
        "reference": Rule(PAGE_URL, pattern=LAST_SEGMENT),
        "description": Rule(_GENY + "/strong/p", "all"),
    }, normalise=False),
    "gezim-fr": Site("www.gezim.fr", {
        "title": Rule("//h1", one_line=True),
        "date": Rule(_by_class("*", "soustitre"), date_format="written", or_fetched=True),
        "contractKind": Rule(_GEZIM_ITEMS, 1),
        "company": Rule(_GEZIM_ITEMS, 3),
        "location": Rule(_COLUMN_ITEMS, 2),
        "reference": Rule(_COLUMN_ITEMS, 3),
        "description": Rule(_by_class("*", "entry-content"), "all"),
    }, normalise=False),
    "groupe_adeva": Site("www.groupe-adeva.fr", {
        "title": Rule(_ADEVA + "//h1", one_line=True),
        "sector": Rule(_ADEVA + _by_class("span", "icon-wrap") + "//span"),
        "date": Rule(_ADEVA + _labelled("span", "Date de parution :", NEXT_TEXT), date_format="written"),
        "reference": Rule(_ADEVA + _labelled("span", "Référence :", NEXT_TEXT)),
        "contractKind": Rule(_ADEVA + _labelled("strong", "Type de contrat :", NEXT_TEXT)),
        "location": Rule(_ADEVA + _labelled("strong", "Lieu :", NEXT_TEXT)),
        "remuneration": Rule(_ADEVA + _labelled("strong", "Salaire :", NEXT_TEXT)),
        "company": Rule("", default="groupe-adeva.fr"),
        "description": Rule("//div[@id='emploi-content']", "all"),
    }),
    "groupeactual": Site("www.groupeactual.eu", {
        "title": Rule(_by_class("h2", "annonce-titre"), one_line=True),
        "date": Rule(_labelled("p", "Publi", "."), after=" le "),
        "contractKind": Rule(_icon_text(_ACTUAL, "contains(@class, 'fa-suitcase')")),
        "location": Rule(_icon_text(_ACTUAL, "contains(@class, 'fa-map-marker')")),
        "remuneration": Rule(_icon_text(_ACTUAL, "contains(@class, 'fa-euro-sign')")),
        "jobKind": Rule(_icon_text(_ACTUAL, "contains(@class, 'fa-clock')")),
        "reference": Rule("//meta[@property='og:url']/@content", pattern=AFTER_LAST_DASH),
        "company": Rule(_by_class("span", "agency-name")),
        "description": Rule(_by_class("article", "wrap"), "all"),
    }),
    "kpmgfr": Site("kpmgfr.referrals.selectminds.com", {
        "title": Rule(_by_class("div", "content_header") + _by_class("h1", "title")),
        "location": Rule(f"//h4[@class='primary_location']/a/span/{NEXT_TEXT}"),
        "sector": Rule(_by_class("dl", "field_category") + "//dd//span"),
        "reference": Rule(PAGE_URL, pattern=AFTER_LAST_DASH),
        "company": Rule("//meta[@property='og:site_name']/@content"),
        "description": Rule(_by_class("div", "job_description"), "all"),
    }),
    "lejobadequat": Site("www.lejobadequat.com", {
        "title": Rule(f"{_ADEQUAT}/following-sibling::{_item('h1', 1)}"),
        "contractKind": Rule(_icon_text(_ADEQUAT_META, "@class='icon-shaking-hands'")),
        "location": Rule(_icon_text(_ADEQUAT_META, "@class='icon-marker'"), pattern=BEFORE_BRACKET),
        "sector": Rule(f"{_ADEQUAT}{_by_class('div', 'job_secteur_infos')}/div[{has_class('job_secteur_title')}]"),
        "reference": Rule(_ADEQUAT + _by_class("div", "job_secteur_ref"), after=":"),
        "company": Rule(_by_class("div", "pageHeader_agenceNavWrapper") + _by_class("div", "agenceLink_title")),
        "description": Rule(f"//div[{has_class('section')} and {has_class('job_content')}]", "all"),
    }),
    "manpower": Site("www.manpower.fr", {
        "title": Rule("//div[@class='infos-lieu']/h1"),
        "date": Rule(f"//div[@class='info-agency'][b[{first_text_contains('Date de')}]]",
                     pattern=r"Date de[^0-9]*([0-9]+/[0-9]+/[0-9]+)"),
        "contractKind": _manpower("Contrat :"),
        "location": _manpower("Lieu de travail :"),
        "sector": _manpower("Secteur d'activité :"),
        "remuneration": _manpower("Salaire :"),
        "reference": Rule(PAGE_URL, pattern=r"([^/]*?)(?:\.html)?$"),
        "company": Rule("//meta[@name='author']/@content", pattern=r"^[\s.]*(.*?)[\s.]*$"),
        "description": Rule("//article[@id='post-description']/div", "all"),
    }),
    "mbda-system": Site("www.mbda-systems.com", {
        "title": Rule(_by_class("*", "job-title"), "all", one_line=True, between=""),
        "date": Rule(_by_class("*", "date"), date_format="yyyy-MM-dd", pattern=r"(\S+)"),
        "contractKind": Rule(_COLUMN_ITEMS, 1),
        "location": Rule(_COLUMN_ITEMS, 2),
        "reference": Rule(_COLUMN_ITEMS, 3),
        "description": Rule(_by_class("*", "col-lg-10") + "/*", "all"),
    }, normalise=False),
    "serva": Site("www.servagroupe-emploi.fr", {
        "title": Rule("//h1"),
        "status": Rule(_labelled("*", "Statut", "span")),
        "sector": Rule(f"{_by_class('*', 'infoTechnique')}/{_item('li', 1)}/{_item('span', 1)}"),
        "date": Rule(_by_class("*", "soustitre"), date_format="written", pattern=r"\ble\s+(.*)"),
        "reference": Rule(_by_class("*", "soustitre"), pattern=r"^[^-.]*\.([^-.]*)"),
        "location": Rule(f"{_by_class('*', 'fonction_contact')}/{_item('p', 1)}"),
        "company": Rule(f"{_by_class('*', 'infoContact')}/{_item('h3', 1)}/text()[normalize-space()]", "last"),
        "description": Rule(_by_class("*", "offre") + "/p", "all"),
    }, normalise=False),
    "sos_interim": Site("www.sos-interim.fr", {
        "title": Rule("//h1"),
        "date": Rule(_labelled("*", "Date de publication", NEXT_CELL), or_fetched=True),
        "contractKind": Rule(_labelled("*", "Type de contrat", NEXT_CELL + "/a")),
        "location": Rule(_labelled("*", "Lieu", NEXT_CELL + "/span")),
        "sector": Rule(_labelled("*", "Secteur d'activite", NEXT_CELL + "/a")),
        "company": Rule(_labelled("*", "Nom de l'agence", NEXT_CELL), pattern=r"^[\s(]*(.*?)[\s(]*$"),
        "reference": Rule(PAGE_URL, pattern=LAST_SEGMENT),
        "description": Rule(f"{_by_class('*', 'wpjb-info')}/following-sibling::*[1][{has_class('wpjb-job-content')}]/*",
                            "all"),
    }, normalise=False),
    "walterspeople": Site("www.walterspeople.fr", {
        "title": Rule(_by_class("div", "job-advert-title") + "//h2"),
        "date": Rule(_walters("date-posted"), date_format="written"),
        "location": Rule(_walters("location")),
        "reference": Rule(_walters("jobref"), after=":"),
        "remuneration": Rule(_labelled("span", "Salaire", NEXT_SPAN)),
        "company": Rule("", default="Walters People"),
        "description": Rule("//div[@itemprop='description']", "all"),
    }),
}


def site_profiles(spark: SparkSession) -> DataFrame:
    """A profile for each of the sites; its layout has the provider's name."""
    return spark.createDataFrame(
        [(name, name, site.host, site.normalise) for name, site in SITES.items()],
        "provider string, layout string, seed_host string, normalise_contract boolean")


def site_offers(pages: DataFrame) -> DataFrame:
    """Every live detail page of the sites as one raw offer row."""
    layouts = {name: layout_of(site.rules, site.normalise) for name, site in SITES.items()}
    return extract_offers(pages, site_profiles(pages.sparkSession), list(layouts), own=layouts)
