"""Readers for the stored crawl tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobfeed.functions.urls import url_host
from jobfeed.schema import TABLES
from jobfeed.sources.sinks import hadoop_fs


class SchemaMismatch(ValueError):
    """A stored file does not have the declared columns and types."""


def _same_shape(found: T.StructType, declared: T.StructType) -> bool:
    if [f.name for f in found.fields] != [f.name for f in declared.fields]:
        return False
    for f, d in zip(found.fields, declared.fields):
        if f.dataType != d.dataType and not (
            isinstance(d.dataType, T.TimestampType) and isinstance(f.dataType, T.TimestampNTZType)
        ):
            return False
    return True


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               check: bool = True) -> DataFrame:
    """Read one stored table with its declared schema.

    With ``check`` on, the files' own schemas are compared first (footers only,
    read by the executors, no data scan).  A column that one file has in excess
    or with another type, or that no file has, is an error instead of a silent
    NULL.  A column that only some files lack reads as NULL there.
    """
    declared = TABLES[name]
    path = table_path(data_dir, name) if fmt == "parquet" else f"{data_dir.rstrip('/')}/{name}"
    if check and fmt == "parquet":
        try:
            found = spark.read.option("mergeSchema", True).parquet(path).schema
        except Exception as error:  # Spark has no class of its own for this error
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            raise SchemaMismatch(f"{path}: files differ in the type of a column") from error
        if not _same_shape(found, declared):
            raise SchemaMismatch(f"{path}: expected {declared.simpleString()}, found {found.simpleString()}")
    return spark.read.schema(declared).format(fmt).load(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The files of one stored table as a stream, whether the table is a single file or a folder of files."""
    path = table_path(data_dir, name)
    fs, stored, _ = hadoop_fs(spark, path)
    reader = spark.readStream.schema(TABLES[name])
    if fs.getFileStatus(stored).isDirectory():
        return reader.parquet(path)
    # A file stream starts from a folder, so a single file is picked from its own by name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def read_pages(spark: SparkSession, data_dir: str, profiles: DataFrame | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Stored pages, each tagged with its url host and the provider whose seed
    host matches it (case-insensitive), NULL when no profile matches."""
    pages = read_table(spark, data_dir, "crawl_pages", fmt)
    profiles = profiles if profiles is not None else read_table(spark, data_dir, "site_profiles")
    hosts = profiles.select(F.lower("seed_host").alias("host"), F.col("provider").alias("matched_provider"))
    # One provider per host: a host listed twice must not duplicate pages.
    hosts = hosts.groupBy("host").agg(F.min("matched_provider").alias("matched_provider"))
    tagged = pages.withColumn("host", url_host(F.col("url")))
    return tagged.join(hosts, "host", "left").select(*pages.columns, "host", "matched_provider")


# Reference SQL (DuckDB): pages tagged with their host and the provider owning it.
READ_PAGES_SQL = """
WITH hosts AS (
  SELECT lower(seed_host) AS host, min(provider) AS matched_provider FROM site_profiles GROUP BY 1),
tagged AS (
  SELECT *, nullif(lower(regexp_replace(regexp_replace(
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')), '')
         AS host
  FROM crawl_pages)
SELECT t.page_id, t.request_key, t.provider, t.seed_id, t.role, t.url, t.status, t.cursor, t.fetched_at,
       t.html, t.host, h.matched_provider
FROM tagged t LEFT JOIN hosts h ON h.host = t.host
"""
