"""String rules for offer fields, written as built-in Spark expressions.

All of them stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as whitespace when a field is stripped: the
# Unicode White_Space characters plus the four ASCII separators U+001C-U+001F
# (the set Python's str.isspace accepts).
UNICODE_SPACES = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_UNICODE_SPACE_RUN = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in UNICODE_SPACES) + "]+"

# Opening tags that become a line break: a name that starts with h and a
# digit, or with br, p, tr or li, in any case (so pre and link count too).
LINE_BREAK_TAG = r"(?i)<(?:h[0-9]|br|p|tr|li)[^>]*>"

# ASCII whitespace only: space, tab, LF, VT, FF, CR.
_ASCII_SPACE_RUN = r"[ \t\n\x0B\f\r]+"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c) -> Column:
    """Strip Unicode whitespace (NBSP included) from both ends."""
    return F.btrim(col_of(c), F.lit(UNICODE_SPACES))


def collapse_spaces(c) -> Column:
    """Replace every whitespace run (ASCII or Unicode) by one space, then strip."""
    return ustrip(F.regexp_replace(col_of(c), _UNICODE_SPACE_RUN, " "))


def html_to_text(c) -> Column:
    """Markup to text that keeps line breaks.

    In order: collapse ASCII whitespace runs to one space; replace each
    opening tag whose name starts with ``h`` and a digit, ``br``, ``p``, ``tr``
    or ``li`` (any case, so ``pre`` and ``link`` too) by a newline; delete every other tag, comments
    included (``<`` to the next ``>``); strip Unicode whitespace at both ends.
    Escaped ``&amp;``, ``&lt;`` and ``&gt;`` are left as they are.
    """
    s = F.regexp_replace(col_of(c), _ASCII_SPACE_RUN, " ")
    s = F.regexp_replace(s, LINE_BREAK_TAG, "\n")
    s = F.regexp_replace(s, r"<[^>]+>", "")
    return ustrip(s)


def _quote(delim: str) -> str:
    return "\\Q" + delim + "\\E"


def before_first(c, delim: str) -> Column:
    """Text before the first ``delim``; all of it when absent."""
    return F.substring_index(col_of(c), delim, 1)


def after_last(c, delim: str) -> Column:
    """Text after the last ``delim``; all of it when absent."""
    return F.substring_index(col_of(c), delim, -1)


def after_first(c, delim: str) -> Column:
    """Text after the first ``delim``; all of it when absent."""
    col = col_of(c)
    return F.coalesce(F.try_element_at(F.split(col, _quote(delim), 2), F.lit(2)), col)


def split_on_word(c, word: str) -> Column:
    """Text after the first standalone ``word`` (not inside another word)."""
    col = col_of(c)
    parts = F.split(col, r"(?<![\p{L}\p{N}])" + _quote(word) + r"(?![\p{L}\p{N}])", 2)
    return F.coalesce(F.try_element_at(parts, F.lit(2)), col)


def utf8_bytes(c) -> Column:
    """UTF-8 byte length (NULL for NULL)."""
    return F.octet_length(col_of(c)).cast("long")
