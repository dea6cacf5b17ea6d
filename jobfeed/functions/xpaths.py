"""Small builders for the XPath 1.0 expressions the site rules use.

Spark's ``xpath_*`` functions need the path as a literal, so site rules are
Python functions that return Column expressions rather than rows of data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_str(s: str) -> str:
    """An XPath string literal for ``s`` (quotes chosen to fit)."""
    if "'" not in s:
        return f"'{s}'"
    if '"' not in s:
        return f'"{s}"'
    parts = s.split("'")
    return "concat(" + ", \"'\", ".join(f"'{p}'" for p in parts) + ")"


def has_class(name: str) -> str:
    """Predicate: the class attribute holds the token ``name``."""
    return f"contains(concat(' ', normalize-space(@class), ' '), ' {name} ')"


def first_text_contains(label: str) -> str:
    """Predicate: the element's first text node contains ``label``."""
    return f"contains(text()[1], {lit_str(label)})"


def string_contains(label: str) -> str:
    """Predicate: the element's whole text contains ``label``."""
    return f"contains(., {lit_str(label)})"


def xstr(xml: Column, path: str) -> Column:
    """String value of the first node the path selects; '' if none."""
    return F.xpath_string(xml, F.lit(path))


def xall(xml: Column, path: str) -> Column:
    """String values of all selected nodes, in document order."""
    return F.xpath(xml, F.lit(path))


def xint(xml: Column, path: str) -> Column:
    return F.xpath_int(xml, F.lit(path))
