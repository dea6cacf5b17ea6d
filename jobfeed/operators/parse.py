"""Repair stored HTML once into well-formed XML so that Spark's ``xpath``
functions can select fields from it.

Spark has no HTML parser, and its XPath functions reject malformed markup.
Pages are therefore repaired exactly once, by a Arrow UDF
built on the standard library's tokenizer, and every later selection runs in
the JVM through ``xpath_string`` / ``xpath``.

The repaired document is a string of XML with one synthetic ``<doc>`` root.
Every element carries an ``_i`` attribute, its 1-based ordinal in document
order, and ``spans`` holds the ``[start, end)`` character offsets of each
element in the XML string (two ints per element).  Together they let a job
recover the outer markup of any selected element with ``substring`` – XPath in
Spark can only return string values.

Repair rules, kept deliberately small and predictable:

* void elements (``br``, ``img``, ``input``, ``meta`` ...) are closed at once;
* a new ``p`` closes an open ``p`` (looking through inline elements only);
  ``li``, ``dt``/``dd``, ``td``/``th``, ``tr``, table sections and ``option``
  close an open sibling of their kind inside the same list or table;
* an end tag closes everything up to its open element and is ignored when no
  such element is open;
* doctypes, processing instructions, namespaced names, duplicate attributes
  and characters that XML forbids are dropped; comments and whitespace-only
  text are kept, because rules count text nodes;
* entities are decoded in text and attributes; the serialiser escapes only
  ``&``, ``<`` and ``>`` (and ``"`` in attributes).

A page that cannot be repaired becomes an empty ``<doc/>`` with its error in
``parse_error``, so one bad page never fails a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that never have content in HTML.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Inline elements an implied </p> may look through.
INLINE_ELEMENTS = frozenset(
    "a abbr b big cite code em font i kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)

# For a start tag, the open elements it closes implicitly, and the elements
# that bound the search (the list or table the sibling must share).
IMPLIED_CLOSE = {
    "li": ({"li"}, {"ul", "ol", "menu", "table", "body", "doc"}),
    "dt": ({"dt", "dd"}, {"dl", "table", "body", "doc"}),
    "dd": ({"dt", "dd"}, {"dl", "table", "body", "doc"}),
    "td": ({"td", "th"}, {"tr", "table", "body", "doc"}),
    "th": ({"td", "th"}, {"tr", "table", "body", "doc"}),
    "tr": ({"tr"}, {"table", "thead", "tbody", "tfoot", "body", "doc"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table", "body", "doc"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table", "body", "doc"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table", "body", "doc"}),
    "option": ({"option"}, {"select", "datalist", "body", "doc"}),
}

_XML_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_.\-]*$")
# Characters XML 1.0 forbids (controls other than tab, LF and CR; surrogates;
# the two non-characters U+FFFE and U+FFFF).
_XML_ILLEGAL = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ud800-\udfff\ufffe\uffff]")
_TO_CHANGE = re.compile("[&<>\x00-\x08\x0b\x0c\x0e-\x1f\ud800-\udfff\ufffe\uffff]")

# Tags that are XML as they stand: most tags of most pages.
_PLAIN_START = re.compile('<([a-z][a-z0-9]*)((?: [a-z][a-z0-9-]*="[^"&<>\x00-\x1f\ud800-\udfff\ufffe\uffff]*")*)>')
_PLAIN_END = re.compile("</([a-z][a-z0-9]*)>")
_ATTR_NAME = re.compile(' ([a-z0-9-]+)="[^"]*"')
# Elements whose content isn't markup, which the tokenizer has to know of.
_RAW_TEXT = frozenset("iframe noembed noframes noscript plaintext script style textarea title xmp".split())


def _text(s: str) -> str:
    if not _TO_CHANGE.search(s):
        return s
    s = _XML_ILLEGAL.sub("", s)
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _attr(s: str) -> str:
    """Attribute text that an XML reader gives back as written, white space included."""
    return _text(s).replace('"', "&quot;").replace("\t", "&#9;").replace("\n", "&#10;").replace("\r", "&#13;")


class _Repairer(HTMLParser):
    """Streams tokens into XML, tracking open elements and their spans."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.out: list[str] = ['<doc _i="0">']
        self.size = len(self.out[0])
        self.stack: list[tuple[str, int]] = []  # (tag, ordinal)
        self.spans: list[int] = []
        self.parents: list[int] = []
        self.count = 0

    # -- output helpers -------------------------------------------------
    def _emit(self, s: str) -> None:
        self.out.append(s)
        self.size += len(s)

    def _open(self, tag: str, attrs: str, empty: bool) -> None:
        self.count += 1
        ordinal = self.count
        start = self.size
        self._emit(f'<{tag} _i="{ordinal}"{attrs}{"/>" if empty else ">"}')
        self.spans.extend((start, 0))
        self.parents.append(self.stack[-1][1] if self.stack else 0)
        if empty:
            self.spans[2 * ordinal - 1] = self.size
        else:
            self.stack.append((tag, ordinal))

    @staticmethod
    def _written(attrs) -> str:
        seen = set()
        parts = []
        for name, value in attrs:
            if name in seen or name == "_i" or not _XML_NAME.match(name or ""):
                continue
            seen.add(name)
            parts.append(f' {name}="{_attr(value if value is not None else "")}"')
        return "".join(parts)

    def _close_top(self) -> None:
        tag, ordinal = self.stack.pop()
        self._emit(f"</{tag}>")
        self.spans[2 * ordinal - 1] = self.size

    def _close_through(self, index: int) -> None:
        while len(self.stack) > index:
            self._close_top()

    # -- tags that need no tokenizing ------------------------------------
    def updatepos(self, i, j):
        return j  # nobody asks for line numbers

    def parse_starttag(self, i):
        plain = _PLAIN_START.match(self.rawdata, i)
        if plain:
            tag, attrs = plain.groups()
            names = _ATTR_NAME.findall(attrs) if attrs else ()
            if tag not in _RAW_TEXT and len(set(names)) == len(names):
                self._start(tag, attrs)
                return plain.end()
        return super().parse_starttag(i)

    def parse_endtag(self, i):
        plain = _PLAIN_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if plain:
            self.handle_endtag(plain[1])
            return plain.end()
        return super().parse_endtag(i)

    # -- tokenizer callbacks -------------------------------------------
    def handle_starttag(self, tag, attrs):
        if _XML_NAME.match(tag):
            self._start(tag, self._written(attrs))

    def _start(self, tag: str, attrs: str) -> None:
        if tag == "p":
            for i in range(len(self.stack) - 1, -1, -1):
                name = self.stack[i][0]
                if name == "p":
                    self._close_through(i)
                    break
                if name not in INLINE_ELEMENTS:
                    break
        elif tag in IMPLIED_CLOSE:
            closes, bounds = IMPLIED_CLOSE[tag]
            for i in range(len(self.stack) - 1, -1, -1):
                name = self.stack[i][0]
                if name in closes:
                    self._close_through(i)
                    break
                if name in bounds:
                    break
        self._open(tag, attrs, tag in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        if not _XML_NAME.match(tag):
            return
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack and self.stack[-1][0] == tag:
            self._close_top()

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                self._close_through(i)
                return

    def handle_data(self, data):
        if data:
            self._emit(_text(data))

    def handle_comment(self, data):
        body = _XML_ILLEGAL.sub("", data).replace("--", "- -")
        if body.endswith("-"):
            body += " "
        self._emit(f"<!--{body}-->")

    def finish(self) -> tuple[str, list[int], list[int]]:
        self.close()
        self._close_through(0)
        self._emit("</doc>")
        return "".join(self.out), self.spans, self.parents


def repair_html(html: str | None) -> tuple[str | None, list[int] | None, list[int] | None, str | None]:
    """Repair one page; returns (xml, spans, parents, error).  NULL html gives NULLs."""
    if html is None:
        return None, None, None, None
    try:
        parser = _Repairer()
        parser.feed(html)
        return *parser.finish(), None
    except Exception as exc:  # a bad page must not fail the task
        return '<doc _i="0"/>', [], [], f"{type(exc).__name__}: {exc}"


DOC_TYPE = T.StructType(
    [
        T.StructField("xml", T.StringType()),
        T.StructField("spans", T.ArrayType(T.IntegerType())),
        T.StructField("parents", T.ArrayType(T.IntegerType())),
        T.StructField("parse_error", T.StringType()),
    ]
)
ARROW_TYPES = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.string()]
PAGES_AT_ONCE = 64


@F.arrow_udf(DOC_TYPE)
def repair_html_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Repairs a few pages at a time, so that memory doesn't follow the number of pages in a batch."""
    for pages in batches:
        for at in range(0, len(pages), PAGES_AT_ONCE):
            docs = [repair_html(html) for html in pages.slice(at, PAGES_AT_ONCE).to_pylist()]
            yield pa.StructArray.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*docs), ARROW_TYPES)],
                                             DOC_TYPE.names)


# The repair is a pure function, but it is declared non-deterministic so that
# Spark treats its output as a barrier: the optimizer otherwise copies the
# call into filters it infers or pushes down (for example the non-empty test
# it derives from exploding a link array) and repairs every page twice.
_repair_once = repair_html_udf.asNondeterministic()


def parse_pages(pages: DataFrame, html_col: str = "html", parents: bool = False) -> DataFrame:
    """Add ``xml``, ``spans`` and ``parse_error`` for each page, once.

    With ``parents`` also the ordinal of each element's parent, 0 at the top.

    Runs the repair in Arrow batches on the executors; the page stays in its
    partition, so no shuffle is introduced.  Filters on page columns must be
    applied before this step (they are not pushed through it).  Persist the
    result when several jobs read it.
    """
    doc = _repair_once(F.col(html_col))
    staged = pages.withColumn("_doc", doc)
    return (
        (staged.withColumn("parents", F.col("_doc.parents")) if parents else staged)
        .withColumn("xml", F.col("_doc.xml"))
        .withColumn("spans", F.col("_doc.spans"))
        .withColumn("parse_error", F.col("_doc.parse_error"))
        .drop("_doc")
    )


def outer_markup(xml: Column, spans: Column, ordinal: Column) -> Column:
    """Outer markup of the element with the given ordinal, helper attributes removed."""
    start = F.try_element_at(spans, ordinal * 2 - 1)
    end = F.try_element_at(spans, ordinal * 2)
    raw = xml.substr(start + 1, end - start)
    return F.regexp_replace(raw, r' _i="[0-9]+"', "")


def spread_for_parsing(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """Deal pages to ``spark.jobfeed.parsePartitions`` tasks before the CPU-bound repair.

    A large crawl is read in many file splits and needs no shuffle: leave the
    setting unset.  Set it where the input has fewer splits than there are
    cores, such as a few files of one row group each.
    """
    partitions = pages.sparkSession.conf.get("spark.jobfeed.parsePartitions", None)
    return pages.repartition(int(partitions), key) if partitions else pages
