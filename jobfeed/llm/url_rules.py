"""Judge urls by allow and block rules, held in a cascade of Bloom filters.

A rule names a host and the start of a path.  A url has a few keys that a rule
could be: its host and each parent domain, with each start of its path that is as
long as some rule's.  The cascade tells which keys are rules.  Its first filter
holds all rules, the second the keys of the given urls that the first one takes
for rules by mistake, the third the rules that the second takes for such
mistakes, and so on until none is left.  As mistakes are sought among all keys of
all given urls, the answers for these urls are exact, and judging needs no join:
each task holds about four bytes for each rule.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobfeed.llm.words import mix, saved
from jobfeed.session import run_dir

SEGMENT_RULES = 1 << 16  # rules whose filters are built by one task
PART_RULES = 1 << 25  # rules whose filters a task holds at once
BITS = 1 / math.log(2)  # a filter with so many bits for each key and probe is half full
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def bit_places(keys: np.ndarray, level: int, probe: int, bits: np.ndarray) -> np.ndarray:
    """The bit that stands for each key (a column of two hashes) in a filter of so many bits."""
    start, step = mix(keys.view(np.uint64) + np.uint64(level))
    return (start + np.uint64(probe) * (step | np.uint64(1))) % bits


def new_filter(keys: np.ndarray, level: int, probes: int = 1) -> np.ndarray:
    """The bits of a Bloom filter that holds the keys."""
    bits = np.zeros(8 * math.ceil(BITS * probes * keys.shape[1] / 8), bool)
    for probe in range(probes if len(bits) else 0):
        bits[bit_places(keys, level, probe, np.uint64(len(bits)))] = True
    return bits


def first_filter(keys: np.ndarray, listed: np.ndarray, probes: int) -> list[np.ndarray]:
    return [new_filter(keys[:, listed], 0, probes)]


def later_filters(keys: np.ndarray, listed: np.ndarray) -> list[np.ndarray]:
    """Filters of the second and later levels, which tell listed keys from the others."""
    filters, inside, outside = [], keys[:, ~listed], keys[:, listed]
    while inside.shape[1]:
        level = len(filters) + 1
        bits = new_filter(inside, level)
        mistaken = bits[bit_places(outside, level, 0, np.uint64(len(bits)))]
        inside, outside = outside[:, mistaken], inside
        filters.append(bits)
    return filters


class Cascade:
    """Filters by level, each in segments that a key's first hash points to."""

    def __init__(self, segments: int, probes: int):
        self.segments, self.probes, self.levels = segments, probes, []

    def add(self, filters: dict[int, list[bytes]]) -> None:
        """Append the levels of all segments; a segment may have fewer than others."""
        for level in range(max(map(len, filters.values()), default=0)):
            parts = [filters.get(i, [])[level:level + 1] for i in range(self.segments)]
            size = np.array([sum(map(len, p)) for p in parts], np.uint64)
            self.levels.append((np.frombuffer(b"".join(b"".join(p) for p in parts), np.uint8), np.cumsum(size) - size, size))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Which keys are listed: those that are first missing at an odd level."""
        listed, left = np.zeros(keys.shape[1], bool), np.arange(keys.shape[1])
        for level, (data, start, size) in enumerate(self.levels):
            listed[left] = level % 2
            segment = keys[0, left] % self.segments
            left, segment = left[size[segment] > 0], segment[size[segment] > 0]
            for probe in range(1 if level else self.probes):
                place = bit_places(keys[:, left], level, probe, size[segment] * np.uint64(8))
                byte, bit = np.divmod(place, np.uint64(8))
                found = data[start[segment] + byte] >> bit.astype(np.uint8) & 1 == 1
                left, segment = left[found], segment[found]
        listed[left] = len(self.levels) % 2
        return listed


def _hashes(keys: pa.StructArray) -> np.ndarray:
    return np.stack([keys.field(name).to_numpy(zero_copy_only=False) for name in ("a", "b")])


def _filters(batches: Iterator[pa.RecordBatch], build: Callable) -> Iterator[pa.RecordBatch]:
    """The filters of each segment, from rows that hold all its keys."""
    for batch in batches:
        filters = [build(_hashes(keys.values), keys.values.field("listed").to_numpy(zero_copy_only=False))
                   for keys in batch.column("keys")]
        packed = [[np.packbits(bits, bitorder="little").tobytes() for bits in own] for own in filters]
        yield pa.record_batch({"segment": batch.column("segment"), "filters": pa.array(packed, pa.list_(pa.binary()))})


def _taken(batches: Iterator[pa.RecordBatch], cascade: Cascade) -> Iterator[pa.RecordBatch]:
    """The distinct keys of each batch that the cascade holds."""
    for batch in batches:
        keys = np.unique(_hashes(batch.column("keys").flatten()), axis=1)
        a, b = keys[:, cascade.holds(keys)]
        yield pa.record_batch({"a": a, "b": b})


def _built(keys: DataFrame, segments: int, build: Callable) -> dict[int, list[bytes]]:
    groups = (keys.groupBy(F.pmod("a", F.lit(segments)).cast("int").alias("segment"))
              .agg(F.collect_list(F.struct("a", "b", "listed")).alias("keys")))
    rows = groups.mapInArrow(partial(_filters, build=build), "segment int, filters array<binary>").toArrow()
    return dict(zip(*(rows[name].to_pylist() for name in ("segment", "filters"))))


def new_cascade(rules: DataFrame, keys: DataFrame) -> Cascade:
    """A cascade that holds the rules (a, b) and, of all ``keys`` (array of a, b), no others."""
    count, seen = rules.count(), keys.agg(F.sum(F.size("keys"))).first()[0] or 0
    segments = count // SEGMENT_RULES + 1
    # With so many probes there are no more mistakes than rules.
    cascade = Cascade(segments, max(math.ceil(math.log2(max(seen, 1) / max(count, 1))), 1))
    rules = rules.withColumn("listed", F.lit(True))
    cascade.add(_built(rules, segments, partial(first_filter, probes=cascade.probes)))
    taken = keys.mapInArrow(partial(_taken, cascade=cascade), "a long, b long").withColumn("listed", F.lit(False))
    known = rules.union(taken).groupBy("a", "b").agg(F.max("listed").alias("listed"))
    cascade.add(_built(known, segments, later_filters))
    return cascade


def first_listed(keys: Column, cascade: Cascade) -> Column:
    """The position of the first key of each array that the cascade holds, or null."""
    @F.arrow_udf("int")
    def position(column: pa.Array) -> pa.Array:
        row = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))
        at = np.flatnonzero(cascade.holds(_hashes(column.flatten())))
        found, first = np.unique(row[at], return_index=True)
        out = np.zeros(len(column), np.int32)
        out[found] = at[first] - np.searchsorted(row, found)
        return pa.array(out, mask=~np.isin(np.arange(len(column)), found))
    return position(keys)


def rule_key(rule: Column, verdict: Column) -> list[Column]:
    """Two independent hashes, by which a rule is known."""
    return [F.xxhash64(verdict, rule).alias("a"), F.xxhash64(rule, verdict).alias("b")]


def possible_rules(shapes: list[tuple[int, int]]) -> Column:
    """All rules that would fit a row's host and path, given the rules' host labels and path lengths; longest first."""
    def fitting(shape: Column) -> Column:
        rule = F.concat(F.call_function("substring_index", F.col("host"), F.lit("."), -shape["labels"]),
                        F.substring("path", F.lit(1), shape["length"]))
        return F.struct(F.length(rule).alias("length"), shape["labels"].alias("labels"), shape["verdict"].alias("verdict"),
                        rule.alias("rule"), *rule_key(rule, shape["verdict"]))
    every = F.array(*[F.struct(F.lit(labels).alias("labels"), F.lit(length).alias("length"), F.lit(verdict).alias("verdict"))
                      for labels, length in shapes for verdict in ("allow", "block")])
    able = F.filter(every, lambda s: (s["labels"] <= F.size(F.split("host", "[.]"))) & (s["length"] <= F.length("path")))
    return F.reverse(F.array_sort(F.transform(able, fitting)))


def lower_host(host: Column) -> Column:
    return F.translate(host, UPPER, LOWER)


def judge_urls(pages: DataFrame, rules: DataFrame, *, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to rows with a url; columns of these names are replaced.

    ``rules`` has rule (``host/path``, or a host alone) and verdict (allow or
    block).  A rule fits its host and all subdomains where the url's path starts
    with the rule's.  The longest fitting rule decides, block before allow where
    both are given; without one, rule is null and the verdict is ``default``.
    The host stands between the first ``://`` and the next ``/``, ``?``, ``#`` or
    the end, the path from there up to ``?``, ``#`` or the end; only A-Z are
    folded.  Both are empty for null urls and those without ``://``.  Rules
    without a host, and with any other verdict, are left out; repeated rules
    count once.  With more rules than a task can hold, the rows are written once
    for each further part of them: pass only the columns that you need.
    """
    spark, folder = pages.sparkSession, run_dir(pages.sparkSession, "url-rules")
    pieces = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    pages = pages.withColumns({"host": lower_host(F.coalesce(F.regexp_extract("url", pieces, 1), F.lit(""))),
                               "path": F.coalesce(F.regexp_extract("url", pieces, 2), F.lit("")),
                               "rule": F.lit(None).cast("int")})
    host, path = (F.regexp_extract("rule", r"(?s)^([^/]+)(.*)$", i) for i in (1, 2))
    rules = (rules.where("verdict IN ('allow', 'block')").select(lower_host(host).alias("host"), path.alias("path"), "verdict")
             .where("host != ''").distinct())
    shapes = rules.select(F.size(F.split("host", "[.]")), F.length("path")).distinct().collect()
    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    possible = possible_rules(sorted(map(tuple, shapes)))
    keys = F.transform(possible, lambda p: F.struct(p["a"], p["b"]))
    listed = rules.select(*rule_key(F.concat("host", "path"), F.col("verdict")))
    parts = listed.count() // PART_RULES + 1
    for part in range(parts):
        cascade = new_cascade(listed.where(F.pmod("b", F.lit(parts)) == part), pages.select(keys.alias("keys")))
        pages = pages.withColumn("rule", F.least("rule", first_listed(keys, cascade)))
        if parts > 1:
            pages = saved(pages, f"{folder}/part-{part}")
    found = F.get(possible, F.col("rule"))
    return pages.withColumns({"rule": found["rule"], "verdict": F.coalesce(found["verdict"], F.lit(default))})


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every stored page."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
