"""Generic selections over repaired pages: headings, label cells, icons, tokens.

These read one kind of element from every page of a kind, rather than one
site's fields, so they return one row per element (exploded arrays) or per
page.  Each page is repaired once and each selection is one ``xpath`` call or
a substring of the repaired document, so no Python runs per element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.functions.text import ustrip
from jobfeed.functions.xpaths import has_class, xall, xstr
from jobfeed.operators.extract import SEP, markup_text
from jobfeed.operators.links import is_partial_response
from jobfeed.operators.parse import outer_markup, parse_pages, spread_for_parsing

# The first direct text node of the first h1, and the number of h1 elements,
# read with one XPath evaluation.
HEADING_AND_COUNT = f"concat(string((//h1)[1]/text()[1]), '{SEP}', count(//h1))"

# Every table cell; label cells and their next sibling cells are found from
# the cells' spans.
TABLE_CELLS = "//td"

# Icon elements: an i whose class holds a token starting with 'fa-'.
ICON_ELEMENTS = "//i[contains(concat(' ', normalize-space(@class)), ' fa-')]"

CSRF_TOKEN = "(//meta[@name='csrf-token'])[1]/@content"


def _decode_entities(c: Column) -> Column:
    """Undo the escaping of the repaired document (``&lt;`` ``&gt;`` ``&quot;`` ``&amp;``)."""
    s = F.replace(c, F.lit("&lt;"), F.lit("<"))
    s = F.replace(s, F.lit("&gt;"), F.lit(">"))
    s = F.replace(s, F.lit("&quot;"), F.lit('"'))
    return F.replace(s, F.lit("&amp;"), F.lit("&"))


def page_headings_of(pages: DataFrame) -> DataFrame:
    """Per HTML page: the first direct text of the first h1 ('' if none), and the h1 count.

    Partial (XML) responses are skipped; a page the repair could not read
    is an empty document, so it gives '' and 0.
    """
    html_pages = pages.where(F.col("html").isNotNull() & ~is_partial_response(F.col("html"))) \
        .select("page_id", "html")
    docs = parse_pages(spread_for_parsing(html_pages))
    parts = F.split(xstr(F.col("xml"), HEADING_AND_COUNT), SEP, 2)
    return docs.select(
        "page_id",
        F.coalesce(ustrip(F.get(parts, 0)), F.lit("")).alias("heading"),
        F.coalesce(F.get(parts, 1).try_cast("int"), F.lit(0)).alias("h1_count"))


def _ordinals(path: str) -> Column:
    return F.transform(xall(F.col("xml"), path + "/@_i"), lambda s: s.cast("int"))


def _text_of(ordinal: Column) -> Column:
    return ustrip(markup_text(outer_markup(F.col("xml"), F.col("spans"), ordinal)))


def label_pairs(pages: DataFrame) -> DataFrame:
    """Label cells (text ending in ':') and the text of the next sibling cell.

    All cells of a page are read with one path and sorted by parent, which puts
    each cell right before its next sibling (XPath's ``following-sibling::td[1]``),
    so time grows with the number of cells.  One row per label in document order;
    ``position`` counts labels only.
    """
    docs = parse_pages(spread_for_parsing(pages.select("page_id", "html")), parents=True)
    cells = F.array_sort(F.transform(_ordinals(TABLE_CELLS), lambda o: F.struct(
        F.element_at("parents", o).alias("parent"), o.alias("o"), _text_of(o).alias("text"))))
    staged = docs.select("page_id", cells.alias("_cells"))

    def pair(c: Column, i: Column) -> Column:
        after = F.get("_cells", i + 1)
        return F.struct(c["o"].alias("o"), c["text"].alias("label"),
                        F.when(after["parent"] == c["parent"], after["text"]).alias("value"))
    labels = F.array_sort(F.filter(F.transform("_cells", pair), lambda p: p["label"].endswith(":") & p["value"].isNotNull()))
    # Labels are numbered inside the page's own array, so no shuffle is needed.
    return staged.select("page_id", F.posexplode(labels).alias("pos", "c")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.label").alias("label"), F.col("c.value").alias("value"))


def icon_values(pages: DataFrame) -> DataFrame:
    """Every ``fa-`` icon of each page and the text node right after it.

    The text is cut from the repaired document between the icon's end and
    the next tag, so an icon followed by an element (not text) gives ''.
    """
    docs = parse_pages(spread_for_parsing(pages.select("page_id", "html")))
    icons = F.arrays_zip(_ordinals(ICON_ELEMENTS).alias("o"),
                         xall(F.col("xml"), ICON_ELEMENTS + "/@class").alias("cls"))

    def value_of(i: Column) -> Column:
        token = F.try_element_at(
            F.filter(F.split(F.trim(i["cls"]), r"\s+"), lambda t: t.startswith("fa-")), F.lit(1))
        end = F.try_element_at(F.col("spans"), i["o"] * 2)
        after = F.substring_index(F.substring(F.col("xml"), end + 1, F.length("xml")), "<", 1)
        return F.struct(token.alias("icon"), F.coalesce(ustrip(_decode_entities(after)), F.lit("")).alias("value"))

    return docs.select("page_id", F.posexplode(F.transform(icons, value_of)).alias("pos", "c")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.icon").alias("icon"), F.col("c.value").alias("value"))


def meta_token(pages: DataFrame) -> DataFrame:
    """The csrf-token meta content of each landing page (NULL when absent)."""
    landing = pages.where((F.col("role") == "landing") & F.col("html").isNotNull()) \
        .select("page_id", "provider", "fetched_at", "html")
    docs = parse_pages(spread_for_parsing(landing))
    token = F.try_element_at(xall(F.col("xml"), CSRF_TOKEN), F.lit(1))
    return docs.select("page_id", "provider", "fetched_at", token.alias("token"))


__all__ = ["page_headings_of", "label_pairs", "icon_values", "meta_token", "has_class"]
