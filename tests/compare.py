"""Helpers to compare a Spark result with rows from DuckDB or plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["crawl_pages", "crawl_requests", "site_profiles", "start_urls", "robots_rules", "offer_store"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def same_multiset(a: list[tuple], b: list[tuple]) -> tuple[bool, str]:
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    if sa == sb:
        return True, ""
    only_a = [r for r in sa if r not in sb][:5]
    only_b = [r for r in sb if r not in sa][:5]
    return False, f"{len(a)} vs {len(b)} rows; only first: {only_a}; only second: {only_b}"
