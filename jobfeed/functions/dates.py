"""Date parsing for offer pages, as Spark expressions.

Every parsed date is returned as a timestamp at midnight UTC, computed from
the day number so that the session time zone never shifts it.  Unparsable or
impossible dates (``31/02/2026``, ``hier``, ``''``) give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobfeed.functions.text import col_of, ustrip

# Month names accepted in written dates, numbered 1-12: French first, then
# English.  Matched ignoring ASCII case only, so accents are required.
FRENCH_MONTHS = [
    "janvier", "février", "mars", "avril", "mai", "juin",
    "juillet", "août", "septembre", "octobre", "novembre", "décembre",
]
ENGLISH_MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# Numeric layouts: regular shape of the text, and the Spark pattern.
NUMERIC_FORMATS = {
    "d/M/yyyy": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    "d/M/yy": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$", "d/M/yy"),
    "dd/MM/yy": (r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$", "dd/MM/yy"),
    "dd.MM.yyyy": (r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$", "dd.MM.yyyy"),
    "yyyy-MM-dd": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
}

# Two-digit years 69-99 are 19xx and 00-68 are 20xx; Spark reads them all as
# 20xx, so years from 2069 on move back one century.
_CENTURY_PIVOT = 2069


def midnight_utc(d: Column) -> Column:
    """Timestamp at 00:00 UTC of a date, independent of the session zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86400))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))


def utc_hour(ts) -> Column:
    """Timestamp truncated to the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(col_of(ts)) / F.lit(3600)) * F.lit(3600))


def parse_numeric_date(c, fmt: str) -> Column:
    """Parse ``d/M/yyyy``, ``d/M/yy``, ``dd/MM/yy``, ``dd.MM.yyyy`` or ``yyyy-MM-dd`` text.

    The whole text, less surrounding Unicode whitespace, must be the date.
    """
    shape, pattern = NUMERIC_FORMATS[fmt]
    text = ustrip(c)
    d = F.when(text.rlike(shape), F.try_to_date(text, pattern))
    if "yyyy" not in pattern:
        d = F.when(F.year(d) >= _CENTURY_PIVOT, F.add_months(d, -1200)).otherwise(d)
    return midnight_utc(d)


def parse_iso_date(c) -> Column:
    """Parse the ``yyyy-MM-dd`` part before ``T`` of an ISO date-time text."""
    return parse_numeric_date(F.substring_index(ustrip(c), "T", 1), "yyyy-MM-dd")


_MONTH_PATTERN = (
    r"(?i)([0-9]{1,2})[ \t\n\x0B\f\r]+("
    + "|".join(FRENCH_MONTHS + ENGLISH_MONTHS)
    + r")[ \t\n\x0B\f\r]+([0-9]{4})"
)


def _month_number(name: Column) -> Column:
    pairs = []
    for i, m in enumerate(FRENCH_MONTHS):
        pairs += [F.lit(m), F.lit(i + 1)]
    for i, m in enumerate(ENGLISH_MONTHS):
        pairs += [F.lit(m), F.lit(i + 1)]
    return F.try_element_at(F.create_map(*pairs), F.lower(name))


def parse_named_month_date(c, fallback) -> Column:
    """Parse the first ``D monthname YYYY`` in the text.

    Text without ``20`` (NULL included) gives ``fallback`` (the fetch time);
    text with ``20`` but no valid date gives NULL.
    """
    col = col_of(c)
    found = col.rlike(_MONTH_PATTERN)
    day = F.regexp_extract(col, _MONTH_PATTERN, 1)
    month = _month_number(F.regexp_extract(col, _MONTH_PATTERN, 2))
    year = F.regexp_extract(col, _MONTH_PATTERN, 3)
    d = F.try_to_date(F.concat_ws("-", year, month.cast("string"), day), "yyyy-M-d")
    parsed = F.when(F.coalesce(found, F.lit(False)), midnight_utc(d))
    return F.when(~F.coalesce(col.contains("20"), F.lit(False)), col_of(fallback)).otherwise(parsed)


def pick_date(items: Column, fallback) -> Column:
    """First item that is wholly a ``d/M/yyyy`` or ``dd.MM.yyyy`` date, else ``fallback``.

    Items are stripped of Unicode whitespace and blank ones are skipped.
    """
    stripped = F.transform(items, lambda x: ustrip(x))
    parsed = F.transform(
        F.filter(stripped, lambda x: x != ""),
        lambda x: F.coalesce(parse_numeric_date(x, "d/M/yyyy"), parse_numeric_date(x, "dd.MM.yyyy")),
    )
    first = F.try_element_at(F.filter(parsed, lambda t: t.isNotNull()), F.lit(1))
    return F.coalesce(first, col_of(fallback))
