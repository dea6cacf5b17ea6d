"""Start requests from the seed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_MARK = "{n}"


def expand_seeds(seeds: DataFrame) -> DataFrame:
    """One start request per seed and number in its range.

    A seed without a range gives one row (``n`` NULL, the template as url);
    a ranged seed gives ``lo..hi`` inclusive with every ``{n}`` replaced, and
    none when ``lo > hi``.  Seeds logged twice count once.
    """
    distinct = seeds.dropDuplicates(["provider", "seed_id"])
    ranged = F.col("lo").isNotNull() & F.col("hi").isNotNull()
    numbers = F.when(~ranged, F.array(F.lit(None).cast("int"))) \
        .when(F.col("lo") <= F.col("hi"), F.sequence("lo", "hi")) \
        .otherwise(F.array().cast("array<int>"))
    rows = distinct.select("provider", "seed_id", "role", "url_template", F.explode(numbers).alias("n"))
    url = F.when(F.col("n").isNull(), F.col("url_template")) \
        .otherwise(F.replace(F.col("url_template"), F.lit(RANGE_MARK), F.col("n").cast("string")))
    return rows.select("provider", "seed_id", "role", F.col("n").cast("int").alias("n"), url.alias("url"))


# Reference SQL (DuckDB): start request urls of every seed over its range.
EXPAND_SEEDS_SQL = """
WITH seeds AS (SELECT DISTINCT provider, seed_id, role, url_template, lo, hi FROM start_urls),
ranged AS (
  SELECT provider, seed_id, role, url_template, CAST(unnest(range(lo, hi + 1)) AS INTEGER) AS n
  FROM seeds WHERE lo IS NOT NULL AND hi IS NOT NULL)
SELECT provider, seed_id, role, CAST(NULL AS INTEGER) AS n, url_template AS url
FROM seeds WHERE lo IS NULL OR hi IS NULL
UNION ALL
SELECT provider, seed_id, role, n, replace(url_template, '{n}', CAST(n AS VARCHAR)) AS url FROM ranged
"""
