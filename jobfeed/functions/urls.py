"""URL rules as Spark expressions: host, RFC 3986 resolution, canonical form.

Resolution and canonicalisation run in the JVM (regular expressions and
higher-order array functions), so link tables of any size are handled without
leaving whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobfeed.functions.text import col_of

# RFC 3986, appendix B: scheme, authority, path, query, fragment.  Each
# optional part is captured with its delimiter so that "absent" ('') and
# "empty" ('?', '#', '//') stay distinct.
_URI = r"^(([^:/?#]+):)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?$"


def _part(c: Column, group: int) -> Column:
    return F.regexp_extract(c, _URI, group)


def url_host(c) -> Column:
    """Lower-cased host of an absolute URL; NULL when there is none."""
    authority = F.regexp_extract(col_of(c), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*$", "")
    return F.when(host != "", F.lower(host))


def url_path_query(c) -> Column:
    """Path plus query of a URL (no fragment), '/' when the path is empty."""
    col = col_of(c)
    path = _part(col, 4)
    return F.concat(F.when(path == "", F.lit("/")).otherwise(path), _part(col, 5))


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 on a path, with array functions."""
    segs = F.split(path, "/", -1)
    kept = F.aggregate(
        segs,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1))
              .when((F.size(acc) == 1) & (F.element_at(acc, 1) != ""), F.array().cast("array<string>"))
              .otherwise(acc))
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    trailing = F.when(last.isin(".", ".."), F.concat(kept, F.array(F.lit(""))))
    joined = F.array_join(F.coalesce(trailing, kept), "/")
    # An absolute path must keep its leading '/', even when '..' climbed past it.
    return F.when(path.startswith("/") & ~joined.startswith("/"), F.concat(F.lit("/"), joined)) \
        .otherwise(joined)


def resolve_url(base, ref) -> Column:
    """Resolve ``ref`` against the absolute ``base`` URL (RFC 3986 section 5.2)."""
    b = col_of(base)
    r = F.coalesce(col_of(ref), F.lit(""))
    b_scheme, b_auth, b_path, b_query = _part(b, 1), _part(b, 3), _part(b, 4), _part(b, 5)
    r_scheme, r_auth, r_path, r_query, r_frag = (_part(r, 1), _part(r, 3), _part(r, 4),
                                                 _part(r, 5), _part(r, 6))
    merged = F.when((b_auth != "") & (b_path == ""), F.concat(F.lit("/"), r_path)) \
        .otherwise(F.concat(F.regexp_extract(b_path, r"^(.*/)", 1), r_path))
    path = (
        F.when(r_scheme != "", remove_dot_segments(r_path))
        .when(r_auth != "", remove_dot_segments(r_path))
        .when(r_path == "", b_path)
        .when(r_path.startswith("/"), remove_dot_segments(r_path))
        .otherwise(remove_dot_segments(merged))
    )
    query = F.when((r_scheme != "") | (r_auth != "") | (r_path != "") | (r_query != ""), r_query) \
        .otherwise(b_query)
    scheme = F.when(r_scheme != "", r_scheme).otherwise(b_scheme)
    auth = F.when((r_scheme != "") | (r_auth != ""), r_auth).otherwise(b_auth)
    return F.when(b.isNotNull() & col_of(ref).isNotNull(),
                  F.concat(scheme, auth, path, query, r_frag))


def canonical_url(c) -> Column:
    """URL without fragment, query parameters sorted by name then value."""
    col = col_of(c)
    no_frag = F.regexp_replace(col, "#.*$", "")
    head = F.regexp_extract(no_frag, r"^([^?]*)", 1)
    query = F.regexp_extract(no_frag, r"^[^?]*\?(.*)$", 1)
    params = F.transform(
        F.split(query, "&", -1),
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("name"),
            F.when(p.contains("="), F.regexp_extract(p, "^[^=]*=(.*)$", 1)).otherwise(F.lit("")).alias("value"),
            p.alias("raw"),
        ),
    )
    sorted_query = F.array_join(F.transform(F.array_sort(params), lambda s: s["raw"]), "&")
    return F.when(no_frag.contains("?"), F.concat(head, F.lit("?"), sorted_query)).otherwise(no_frag)


def strip_query(c) -> Column:
    """URL with query and fragment removed."""
    return F.regexp_extract(col_of(c), r"^([^?#]*)", 1)
