"""Read keys from JSON-LD scripts without a per-row Python parser.

The value after a key's last occurrence is taken, at any depth.  Quotes inside
strings are escaped, so a quoted key name before a colon is always a key.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobfeed.functions.text import col_of

# Possessive, so that long strings with many escapes don't nest calls.
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_PIECE = _STRING + r'|[\[\]{}]|[^"\[\]{}]++'


def is_json(text: Column) -> Column:
    """Whether the text is one JSON value and nothing else; keys may repeat."""
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.json_array_length(F.concat(F.lit("[["), text, F.lit("],0]"))) == 2
    return F.coalesce(one & closed, F.lit(False))


def _bracketed(text: Column) -> Column:
    """The array or object that the text starts with, as written."""
    def add(seen: Column, piece: Column) -> Column:
        depth = seen["depth"] + F.when(piece.isin("[", "{"), 1).when(piece.isin("]", "}"), -1).otherwise(0)
        return F.when((seen["depth"] == 0) & (seen["length"] > 0), seen).otherwise(
            F.struct(depth.alias("depth"), (seen["length"] + F.length(piece)).alias("length")))
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("length"))
    pieces = F.regexp_extract_all(text, F.lit(_PIECE), 0)
    return F.substring(text, F.lit(1), F.aggregate(pieces, start, add)["length"])


def last_value(text: Column, key: str) -> Column:
    """The value of the key's last occurrence: strings decoded, others as written; '' for null or no value."""
    parts = F.split(text, rf'(?<!\\)"{re.escape(key)}"\s*:\s*')
    rest = F.element_at(parts, -1)
    string = F.get_json_object(F.concat(F.lit("["), F.regexp_extract(rest, "^" + _STRING, 0), F.lit("]")), "$[0]")
    plain = F.regexp_extract(rest, r"^[^,}\]\s]*", 0)
    value = F.when(rest.startswith('"'), string).when(rest.rlike(r"^[\[{]"), _bracketed(rest)).when(plain != "null", plain)
    return F.coalesce(F.when(F.size(parts) > 1, value), F.lit(""))


def jsonld_values(script, keys: list[str]) -> dict[str, Column]:
    """Values for ``keys`` from one JSON-LD script text ('' if absent or invalid)."""
    text = col_of(script)
    valid = is_json(text)
    return {k: F.when(valid, last_value(text, k)).otherwise(F.lit("")) for k in keys}
