"""Field extraction from detail pages, one rule set per page layout.

Each layout maps to a function that returns Column expressions over the
repaired document (``xml``/``spans``), the page url and its fetch time.  All
layouts are evaluated in one projection: a ``CASE`` on the provider's layout
picks the rule set, so each page is parsed once and only its own rules run.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.functions.contract import FULL_TIME, normalize_contract, normalize_job_kind
from jobfeed.functions.dates import parse_iso_date, parse_named_month_date, parse_numeric_date, pick_date
from jobfeed.functions.jsonld import jsonld_values
from jobfeed.functions.text import (after_first, after_last, before_first, collapse_spaces,
                                    html_to_text, ustrip)
from jobfeed.functions.xpaths import first_text_contains, has_class, lit_str, string_contains, xall, xstr
from jobfeed.operators.parse import outer_markup, parse_pages, spread_for_parsing
from jobfeed.schema import OFFER_COLUMNS, RAW_OFFER_COLUMNS

LAYOUTS = ["table", "icons", "jsonld", "ajax", "months", "meta"]

# A dead page is a redirect to the sites' not-found page.
DEAD_MARKER = "offre-non-trouvee"

# Fields every layout yields before assembly.
RAW_FIELDS = ["date", "date_raw", "title", "location", "contractKind", "company", "description_markup",
              "remuneration", "reference", "sector", "jobKind_raw", "jobKind", "offer_status"]


def is_live(status: Column, url: Column) -> Column:
    return (F.coalesce(status.between(200, 299), F.lit(False))
            & F.coalesce(~url.contains(DEAD_MARKER), F.lit(False)))


def live_detail_pages(pages: DataFrame) -> DataFrame:
    """Detail pages with a 2xx status, a body, and no not-found redirect."""
    return pages.where((F.col("role") == "detail") & F.col("html").isNotNull()
                       & is_live(F.col("status"), F.col("url")))


# -- document helpers -------------------------------------------------------

def _xml() -> Column:
    return F.col("xml")


def _spans() -> Column:
    return F.col("spans")


def text(path: str) -> Column:
    """Stripped string value of the first node ``path`` selects; '' if none."""
    return ustrip(xstr(_xml(), path))


def ordinals(path: str) -> Column:
    """Ordinals of the elements ``path`` selects, in document order."""
    return F.transform(xall(_xml(), path + "/@_i"), lambda s: s.cast("int"))


def markup_of(path: str) -> Column:
    """Outer markup of the first element ``path`` selects; NULL if none."""
    first = F.try_element_at(ordinals(path), F.lit(1))
    return outer_markup(_xml(), _spans(), first)


def markups_of(path: str) -> Column:
    """Outer markups of all elements ``path`` selects, in document order."""
    return F.transform(ordinals(path), lambda i: outer_markup(_xml(), _spans(), i))


def markup_text(markup: Column) -> Column:
    """String value of an element from its outer markup."""
    s = F.regexp_replace(markup, r"(?s)<!--.*?-->", "")
    s = F.regexp_replace(s, r"<[^>]+>", "")
    s = F.replace(F.replace(F.replace(F.replace(s, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">")),
                            F.lit("&quot;"), F.lit('"')), F.lit("&amp;"), F.lit("&"))
    return s


def texts_of(path: str) -> Column:
    """Stripped string values of all elements ``path`` selects."""
    return F.transform(markups_of(path), lambda m: ustrip(markup_text(m)))


def description_of(markup: Column) -> Column:
    return F.coalesce(html_to_text(markup), F.lit(""))


def after_text(node_test: str) -> str:
    """Path of the text node that follows ``node_test`` as a sibling."""
    return f"{node_test}/following-sibling::text()[1]"


# -- layout rules -----------------------------------------------------------
#
# Each layout lists the XPath expressions whose first string value it needs,
# and a builder that turns those values into fields.  All the expressions of
# a layout are evaluated by ONE ``xpath_string`` call on
# ``concat(p1, SEP, p2, ...)``, so each page is parsed by the
# XML reader once for them, not once per field.  SEP (U+0001) can never occur
# in the repaired document, whose serialiser removes it.
#
# ``/descendant::x`` selects what ``//x`` does, but Java's XPath finds it in one
# step instead of asking every node of the page for its children.

SEP = "\x01"


def _label_td(lbl: str) -> str:
    return f"/descendant::td[{first_text_contains(lbl)}]/following-sibling::td[1]"


def _icon(cls: str) -> str:
    return after_text(f"/descendant::i[{has_class(cls)}]")


def _ajax_label(lbl: str) -> str:
    return after_text(f"/descendant::label[{string_contains(lbl)}]")


def _info(key: str) -> str:
    return f"/descendant::div[{has_class('informations')}][span[1][normalize-space(.)={lit_str(key)}]]/span[last()]"


def _first_ordinal(path: str) -> str:
    return f"({path})[1]/@_i"


TABLE_PATHS = {
    "title": "/descendant::div[@id='corps']/descendant::h2",
    "date": _label_td("Date de début de mission :"),
    "location": _label_td("Lieu de mission:"),
    "company": _label_td("Nom :"),
    "contract": _label_td("Type de contrat :"),
    "sector": _label_td("Secteur :"),
    "pay": _label_td("Rémunération :"),
    "reference": "/descendant::input[@name='id']/@value",
    "desc": _first_ordinal("/descendant::div[@id='corps']/descendant::table[@width='100%']"),
}

ICONS_PATHS = {
    "title": f"/descendant::div[{has_class('annonce-content')}]/descendant::h1",
    "date": _icon("fa-calendar-alt"),
    "contract": _icon("fa-tags"),
    "location": _icon("fa-map-marker-alt"),
    "sector": _icon("fa-folder-open"),
    "pay": _icon("fa-euro-sign"),
    "job_kind": _icon("fa-clock"),
    "reference": f"/descendant::p[{has_class('annonce-reference')}]",
    "company": f"/descendant::div[{has_class('annonce-information')}]/descendant::h2",
    "desc": f"/descendant::h2[{string_contains('A propos du poste')}][1]/../following-sibling::div[1]/@_i",
}

JSONLD_PATHS = {
    "script": "(/descendant::script[@type='application/ld+json'])[1]",
    "title": f"/descendant::div[{has_class('title')}]/descendant::h1",
    "sector": f"/descendant::span[{first_text_contains('Secteur :')}]/span",
    "reference": f"(/descendant::strong[{string_contains('Référence :')}])[1]/../text()[last()]",
}
JSONLD_KEYS = ["datePosted", "addressLocality", "name", "skills"]
JSONLD_SECTIONS = ["company-description", "job-description", "profile-description"]
JSONLD_CRITERIA = f"/descendant::div[{has_class('matching-criteria')}]/descendant::li/span/span/text()"
JSONLD_SECTION_PATH = "/descendant::section[" + " or ".join(has_class(c) for c in JSONLD_SECTIONS) + "]"

AJAX_PATHS = {
    "title": f"/descendant::span[{has_class('m-job-order-fields-header')}]",
    "date": _ajax_label("Date de publication"),
    "contract": _ajax_label("Type:"),
    "location": _ajax_label("Où:"),
    "sector": _ajax_label("Catégorie:"),
    "reference": _ajax_label("Numéro  du poste"),
    "job_kind": _ajax_label("Taux d'occupation"),
    "pay": after_text(f"/descendant::b[{string_contains('Salaire')}]"),
}
AJAX_DESCRIPTION = f"/descendant::div[{has_class('m-job-order-description')}]/p"

MONTHS_PATHS = {
    "title": f"/descendant::h1[{has_class('intro_article')}]",
    "subtitle": f"/descendant::p[{has_class('soustitre')}]",
    "company": _info("Employeur"),
    "sector": _info("Secteur"),
    "contract": _info("Contrat"),
    "desc": _first_ordinal(f"/descendant::div[{has_class('descriptif')}]"),
}
MONTHS_ADDRESS = f"/descendant::p[{has_class('address')}]"

META_PATHS = {
    "title": f"/descendant::div[{has_class('principal-offer')}]/descendant::h1",
    "date": after_text(f"/descendant::span[{string_contains('Date de publication :')}]"),
    "contract": f"/descendant::li[{has_class('contract-type')}]/text()[1]",
    "location": after_text(f"/descendant::i[{has_class('fa-map-marker')}]"),
    "sector": f"/descendant::li[{first_text_contains('Secteur d' + chr(39) + 'activité :')}]/span",
    "reference": f"/descendant::li[{first_text_contains('Référence')}]",
    "pay": f"/descendant::li[{first_text_contains('Salaire')}]",
    "company": "/descendant::meta[@name='application-name']/@content",
    "desc": _first_ordinal(f"/descendant::div[{has_class('principal-offer-desc')}]"),
}

LAYOUT_PATHS = {"table": TABLE_PATHS, "icons": ICONS_PATHS, "jsonld": JSONLD_PATHS,
                "ajax": AJAX_PATHS, "months": MONTHS_PATHS, "meta": META_PATHS}


def concat_path(paths: dict[str, str]) -> str:
    """One XPath expression whose value is every path's string, SEP-separated."""
    return "concat(" + f", '{SEP}', ".join(paths.values()) + ", '')"


def looked_up(paths: dict[str, str], at_once: int | None = None) -> Column:
    """Every path's string, SEP-separated; ``at_once`` bounds the paths of one XPath evaluation."""
    names, size = list(paths), at_once or len(paths)
    texts = [xstr(_xml(), concat_path({n: paths[n] for n in names[i:i + size]})) for i in range(0, len(names), size)]
    joined = texts[0]
    for text_ in texts[1:]:
        joined = F.concat(joined, F.lit(SEP), text_)
    return joined


def _markup_by_ordinal(ordinal: Column) -> Column:
    return outer_markup(_xml(), _spans(), ordinal.try_cast("int"))


def table_fields(v: dict[str, Column]) -> dict[str, Column]:
    """Label-table pages: ``td`` label cells followed by value cells."""
    date_raw = ustrip(v["date"])
    return {
        "title": collapse_spaces(v["title"]),
        "date_raw": date_raw,
        "date": parse_numeric_date(date_raw, "d/M/yyyy"),
        "location": ustrip(v["location"]),
        "company": ustrip(v["company"]),
        "contractKind": ustrip(v["contract"]),
        "sector": ustrip(v["sector"]),
        "remuneration": ustrip(v["pay"]),
        "reference": ustrip(v["reference"]),
        "description_markup": _markup_by_ordinal(v["desc"]),
        "jobKind_raw": F.lit(None).cast("string"),
        "jobKind": F.lit(FULL_TIME),
    }


def icons_fields(v: dict[str, Column]) -> dict[str, Column]:
    """Icon-labelled pages: the value is the text after an ``i`` icon."""
    date_raw = ustrip(v["date"])
    job_kind_raw = ustrip(v["job_kind"])
    return {
        "title": ustrip(v["title"]),
        "date_raw": date_raw,
        "date": parse_numeric_date(date_raw, "d/M/yyyy"),
        "contractKind": ustrip(v["contract"]),
        "location": ustrip(v["location"]),
        "sector": ustrip(v["sector"]),
        "remuneration": ustrip(v["pay"]),
        "reference": ustrip(after_last(v["reference"], ":")),
        "company": ustrip(v["company"]),
        "description_markup": _markup_by_ordinal(v["desc"]),
        "jobKind_raw": job_kind_raw,
        "jobKind": normalize_job_kind(job_kind_raw),
    }


def jsonld_aux(v: dict[str, Column]) -> Column:
    """Values the JSON-LD rules use several times, computed once per page."""
    values = jsonld_values(v["script"], JSONLD_KEYS)
    return F.struct(*[values[k].alias(k) for k in JSONLD_KEYS],
                    ustrip(F.array_join(xall(_xml(), JSONLD_CRITERIA), "-")).alias("criteria"))


def jsonld_fields(v: dict[str, Column]) -> dict[str, Column]:
    """Pages with a JSON-LD job posting plus criteria lists."""
    aux = F.col("_aux")
    date_raw = ustrip(aux["datePosted"])
    criteria = aux["criteria"]
    return {
        "title": ustrip(v["title"]),
        "date_raw": date_raw,
        "date": parse_iso_date(date_raw),
        "location": ustrip(before_first(aux["addressLocality"], "(")),
        "company": ustrip(aux["name"]),
        "contractKind": criteria,
        "sector": ustrip(v["sector"]),
        "reference": ustrip(v["reference"]),
        "description_markup": F.array_join(markups_of(JSONLD_SECTION_PATH), "<br>"),
        "remuneration": F.lit(""),
        "jobKind_raw": criteria,
        "jobKind": normalize_job_kind(criteria),
    }


def ajax_fields(v: dict[str, Column]) -> dict[str, Column]:
    """Pages of sites whose listings arrive as XML partial responses."""
    date_raw = ustrip(after_first(v["date"], " le "))
    job_kind_raw = ustrip(v["job_kind"])
    return {
        "title": collapse_spaces(v["title"]),
        "date_raw": date_raw,
        "date": parse_numeric_date(date_raw, "dd/MM/yy"),
        "contractKind": ustrip(v["contract"]),
        "location": ustrip(v["location"]),
        "sector": ustrip(v["sector"]),
        "reference": ustrip(v["reference"]),
        "remuneration": ustrip(after_first(v["pay"], ":")),
        "company": F.col("provider"),
        "description_markup": F.array_join(markups_of(AJAX_DESCRIPTION), "<br>"),
        "jobKind_raw": job_kind_raw,
        "jobKind": normalize_job_kind(job_kind_raw),
    }


def months_fields(v: dict[str, Column]) -> dict[str, Column]:
    """Pages dated with French month names, with key/value info blocks."""
    date_raw = ustrip(after_first(v["subtitle"], " le "))
    return {
        "title": collapse_spaces(v["title"]),
        "date_raw": date_raw,
        "date": parse_named_month_date(date_raw, F.col("fetched_at")),
        "company": ustrip(v["company"]),
        "sector": ustrip(v["sector"]),
        "contractKind": ustrip(v["contract"]),
        "location": F.array_join(texts_of(MONTHS_ADDRESS), ", "),
        "reference": ustrip(after_last(F.col("url"), "=")),
        "description_markup": _markup_by_ordinal(v["desc"]),
        "remuneration": F.lit(""),
        "jobKind_raw": F.lit(None).cast("string"),
        "jobKind": F.lit(FULL_TIME),
    }


def meta_fields(v: dict[str, Column]) -> dict[str, Column]:
    """Pages with labelled list items and the company in a meta tag."""
    date_raw = ustrip(v["date"])
    return {
        "title": ustrip(v["title"]),
        "date_raw": date_raw,
        "date": parse_numeric_date(date_raw, "d/M/yyyy"),
        "contractKind": ustrip(v["contract"]),
        "location": ustrip(v["location"]),
        "sector": ustrip(v["sector"]),
        "reference": ustrip(after_first(v["reference"], ":")),
        "remuneration": ustrip(after_first(v["pay"], ":")),
        "company": ustrip(v["company"]),
        "description_markup": _markup_by_ordinal(v["desc"]),
        "jobKind_raw": F.lit(None).cast("string"),
        "jobKind": F.lit(FULL_TIME),
    }


LAYOUT_BUILDERS = {"table": table_fields, "icons": icons_fields, "jsonld": jsonld_fields,
                   "ajax": ajax_fields, "months": months_fields, "meta": meta_fields}


# Intermediate values some layouts reuse across fields.
LAYOUT_AUX = {"jsonld": jsonld_aux}


class Layout(NamedTuple):
    """How to read one kind of detail page.

    ``paths`` names XPath lookups, run together; ``fields`` turns their
    strings into the raw offer fields; ``aux`` computes what it uses often.
    ``at_once`` splits the lookups: Java's XPath compiler refuses expressions
    with more than 100 operators or 10 bracketed paths.
    """

    paths: dict[str, str]
    fields: Callable[[dict[str, Column]], dict[str, Column]]
    aux: Callable[[dict[str, Column]], Column] | None = None
    at_once: int | None = None


BUILT_IN = {name: Layout(paths, LAYOUT_BUILDERS[name], LAYOUT_AUX.get(name)) for name, paths in LAYOUT_PATHS.items()}


# As a rule's path: the address of the page instead of a place in it.
PAGE_URL = "page address"

# Lookups of a layout made of rules that share one XPath evaluation.
PATHS_AT_ONCE = 3


class Rule(NamedTuple):
    """Where an offer field's value stands.

    ``path`` is an XPath of elements, texts or attributes (a ``meta`` tag's
    ``@content``, say), PAGE_URL, or '' for a field that is always ``default``.
    ``take`` picks the first match by default, the n-th, ``"last"``, or
    ``"all"`` elements joined by ``", "``.  Only what follows the first
    ``after`` counts, if given, and of that only what the first group of the
    regular expression ``pattern`` matches.  With ``between``, all texts are
    joined by it as they stand.  ``one_line`` makes one space of
    each run of white space.  ``default`` stands in for an empty value.

    ``date_format`` reads numeric dates; ``"written"`` reads dates with month
    names, or day, month and year between slashes or dots.  With
    ``or_fetched`` a date text that holds no year is the time of the fetch.
    A date rule that takes all matches uses the first that is a date, else
    the time of the fetch.
    """

    path: str
    take: int | str = 1
    after: str | None = None
    date_format: str = "d/M/yyyy"
    pattern: str | None = None
    one_line: bool = False
    default: str = ""
    or_fetched: bool = False
    between: str | None = None


def _date_by(rule: Rule, raw: Column) -> Column:
    fetched, none = F.col("fetched_at"), F.lit(None).cast("timestamp")
    if rule.take == "all":
        return pick_date(texts_of(rule.path), fetched)
    if rule.date_format == "written":
        return F.coalesce(parse_numeric_date(F.translate(raw, ".", "/"), "d/M/yyyy"),
                          parse_named_month_date(raw, fetched if rule.or_fetched else none))
    date = parse_numeric_date(raw, rule.date_format)
    return F.when(~raw.contains("20"), fetched).otherwise(date) if rule.or_fetched else date


def layout_of(rules: dict[str, Rule], normalise: bool = True) -> Layout:
    """A layout for a new site from a rule for each offer field.

    Fields: title, location, company, contractKind, sector, remuneration,
    reference, jobKind, status (else ``new``), date and description (the markup of one element, or of
    all with a line break between).  Values are stripped, and '' where nothing
    matches or no rule is given.  The job kind is normalised, and the contract
    too unless ``normalise`` is off; without a date rule an offer has the date
    of its fetch.
    """
    def has_lookup(rule: Rule) -> bool:
        return rule.take != "all" and rule.path not in ("", PAGE_URL)

    def one(name: str, rule: Rule) -> str:
        picked = f"({rule.path})[{'last()' if rule.take == 'last' else rule.take}]"
        return _first_ordinal(picked) if name == "description" else picked

    def fields(v: dict[str, Column]) -> dict[str, Column]:
        def text(name: str) -> Column:
            if name not in rules:
                return F.lit("")
            rule = rules[name]
            if has_lookup(rule):
                value = v[name]
            elif rule.path == PAGE_URL:
                value = F.col("url")
            else:
                value = F.lit("") if not rule.path else F.array_join(texts_of(rule.path), ", ") if rule.between is None \
                    else F.array_join(F.transform(markups_of(rule.path), markup_text), rule.between)
            value = after_first(value, rule.after) if rule.after else value
            value = F.regexp_extract(value, rule.pattern, 1) if rule.pattern else value
            value = collapse_spaces(value) if rule.one_line else ustrip(value)
            return F.when(value == "", rule.default).otherwise(value) if rule.default else value

        def markup() -> Column:
            if "description" not in rules:
                return F.lit("")
            rule = rules["description"]
            return _markup_by_ordinal(v["description"]) if has_lookup(rule) else \
                F.array_join(markups_of(rule.path), "<br>")
        date_raw, contract = text("date"), text("contractKind")
        plain = ("title", "location", "company", "sector", "remuneration", "reference")
        return {name: text(name) for name in plain} | {
            "date_raw": date_raw, "date": _date_by(rules["date"], date_raw) if "date" in rules else F.col("fetched_at"),
            "contractKind": normalize_contract(contract) if normalise else contract,
            "description_markup": markup(),
            "jobKind_raw": text("jobKind"), "jobKind": normalize_job_kind(text("jobKind")), "offer_status": text("status")}

    return Layout({name: one(name, rule) for name, rule in rules.items() if has_lookup(rule)}, fields,
                  at_once=PATHS_AT_ONCE)


def _case(layouts: list[str], value_of) -> Column:
    expr = None
    for layout in layouts:
        cond = F.col("layout") == layout
        expr = F.when(cond, value_of(layout)) if expr is None else expr.when(cond, value_of(layout))
    return expr


def select_raw_fields(docs: DataFrame, layouts: list[str] | None = None,
                      own: dict[str, Layout] | None = None) -> DataFrame:
    """Add the raw fields of each page by its layout's rules.

    ``own`` adds layouts by name, or replaces built-in ones.

    Separate projections: the first runs the single XPath lookup of the
    page's layout into ``_parts``; the next computes values a layout reuses
    (``_aux``); the last builds the fields.  Spark keeps them apart because
    each intermediate column is expensive and used many times, so no lookup
    is repeated per field.
    """
    known = BUILT_IN | (own or {})
    layouts = layouts or list(known)
    picked = {L: {name: F.get(F.col("_parts"), i) for i, name in enumerate(known[L].paths)} for L in layouts}
    lookup = _case(layouts, lambda L: looked_up(known[L].paths, known[L].at_once))
    staged = docs.withColumn("_parts", F.split(lookup, SEP, -1))
    aux_layouts = [L for L in layouts if known[L].aux]
    if aux_layouts:
        staged = staged.withColumn("_aux", _case(aux_layouts, lambda L: known[L].aux(picked[L])))
    per_layout = {L: known[L].fields(picked[L]) for L in layouts}
    cols = {f: _case(layouts, lambda L, f=f: per_layout[L].get(f, F.lit(""))) for f in RAW_FIELDS}
    fields = staged.withColumns(cols).drop("_parts", "_aux")
    return fields.withColumn("description", description_of(F.col("description_markup")))


def assemble_offers(fields: DataFrame, skills: Column | None = None) -> DataFrame:
    """Project raw fields to the fixed offer record.

    Adds the constants (empty ``companyId``/``offerId``, status ``new`` where the page gives none), the
    provider's ``domain`` from its seed host, ``uid`` = provider-reference and
    ``skills`` (a caller's Column, default ``['skill']``).  ``contractKind`` is
    normalised where the provider's profile asks for it.
    """
    skills = skills if skills is not None else F.array(F.lit("skill"))
    contract = F.when(F.col("normalise_contract"), normalize_contract(F.col("contractKind"))) \
        .otherwise(F.col("contractKind"))
    ts_null = F.lit(None).cast("timestamp")
    out = fields.withColumns({
        "contractKind": contract,
        "companyId": F.lit(""),
        "offerId": F.lit(""),
        "status": F.when(F.col("offer_status") != "", F.col("offer_status")).otherwise("new"),
        "domain": F.concat(F.lit("https://"), F.col("seed_host"), F.lit("/")),
        "uid": F.concat(F.col("provider"), F.lit("-"), F.col("reference")),
        "skills": skills,
        "descriptionPlus": F.lit(None).cast("string"),
        "chunk": F.lit(None).cast("string"),
        "created_at": ts_null,
        "updated_at": ts_null,
    })
    return out


def extract_detail_fields(pages: DataFrame, profiles: DataFrame, layouts: list[str] | None = None,
                          own: dict[str, Layout] | None = None) -> DataFrame:
    """Live detail pages joined to their profile, parsed once, raw fields added.

    Keeps ``fetched_at``, ``layout`` and ``normalise_contract`` beside the
    fields for the jobs that need them.
    """
    prof = profiles.select("provider", "layout", "seed_host", "normalise_contract")
    if layouts:
        prof = prof.where(F.col("layout").isin(layouts))
    live = live_detail_pages(pages).select("page_id", "provider", "url", "fetched_at", "html")
    joined = live.join(prof, "provider", "inner")
    docs = parse_pages(spread_for_parsing(joined)).drop("html")
    return select_raw_fields(docs, layouts, own)


def extract_offers(pages: DataFrame, profiles: DataFrame, layouts: list[str] | None = None,
                   keep: list[str] | None = None, own: dict[str, Layout] | None = None) -> DataFrame:
    """Every live detail page of a known provider as one raw offer row.

    ``own`` holds layouts for sites the library doesn't know, by the layout
    name that their profile gives; a built-in name replaces that layout.

    ``keep`` names extra columns to carry (for example ``fetched_at``).
    """
    fields = extract_detail_fields(pages, profiles, layouts, own)
    offers = assemble_offers(fields)
    return offers.select(*RAW_OFFER_COLUMNS, *(keep or []))


__all__ = ["LAYOUTS", "OFFER_COLUMNS", "extract_offers", "assemble_offers", "live_detail_pages",
           "select_raw_fields", "extract_detail_fields", "is_live", "Layout", "PAGE_URL", "Rule", "layout_of"]
