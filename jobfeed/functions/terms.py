"""Find the terms of a given list in texts, as whole words."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(text: str) -> str:
    """Text without differences of case, white space and composed or combining accents."""
    return re.sub(r"\s+", " ", unicodedata.normalize("NFC", unicodedata.normalize("NFC", text).casefold()))


def _continues(char: str) -> bool:
    return char.isalnum() or unicodedata.combining(char) > 0


def terms_in(text: Column, terms: list[str]) -> Column:
    """The terms that occur in ``text`` with no letter or digit beside them, in the order of ``terms``.

    One pass finds all terms at once, however many there are.  NULL has none.
    """
    import ahocorasick  # only this function needs it

    @F.pandas_udf("array<string>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        places = defaultdict(list)
        for i, term in enumerate(dict.fromkeys(terms)):
            places[folded(term).strip()].append((i, term))
        places.pop("", None)
        finder = ahocorasick.Automaton()
        for key, found in places.items():
            finder.add_word(key, (len(key), found))
        finder.make_automaton()

        def tags(value: str | None) -> list[str]:
            if not value or not places:
                return []
            inside = f" {folded(value)} "
            hits = {hit for end, (size, found) in finder.iter(inside)
                    if not _continues(inside[end + 1:end + 2] or " ") and not inside[end - size:end - size + 1].isalnum()
                    for hit in found}
            return [term for _, term in sorted(hits)]
        for batch in batches:
            yield batch.map(tags, na_action=None)
    return find(F.coalesce(text, F.lit("")))
