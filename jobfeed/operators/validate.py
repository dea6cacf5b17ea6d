"""Offer validation: required fields, date type and job kind.

Every extracted row comes out exactly once, either accepted (no reject code)
or rejected with the first failing reason.  The rule lists come from the
provider's profile, joined in by provider; Spark broadcasts that table on its
size statistics and falls back to a shuffle join when it is large.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobfeed.functions.contract import FULL_TIME, PART_TIME, normalize_contract
from jobfeed.schema import OFFER_COLUMNS, RAW_OFFER_COLUMNS, VALIDATED_COLUMNS

# Required fields when a provider has no profile of its own.
DEFAULT_REQUIRED = ["date", "title", "location", "description", "contractKind"]

MISSING_FIELDS = "missing_fields"
BAD_DATE = "bad_date"
BAD_JOB_KIND = "bad_job_kind"


def _empty_map(offers: DataFrame) -> Column:
    """Map from field name to whether that field is empty in the row."""
    pairs = []
    for name, dtype in offers.dtypes:
        if name in ("page_id", "date", "date_raw") or name not in RAW_OFFER_COLUMNS:
            continue
        c = F.col(name)
        if dtype.startswith("array"):
            empty = c.isNull() | (F.size(c) == 0)
        else:
            empty = c.isNull() | (c.cast("string") == "")
        pairs += [F.lit(name), empty]
    date_empty = F.col("date").isNull() & (F.col("date_raw").isNull() | (F.col("date_raw") == ""))
    pairs += [F.lit("date"), date_empty]
    return F.create_map(*pairs)


def with_required(offers: DataFrame, profiles: DataFrame) -> DataFrame:
    rules = profiles.select("provider", F.col("required").alias("_required"))
    default = F.array(*[F.lit(f) for f in DEFAULT_REQUIRED])
    return offers.join(rules, "provider", "left") \
        .withColumn("_required", F.coalesce(F.col("_required"), default))


def missing_fields(offers: DataFrame) -> Column:
    """Required names whose value is NULL, '' or an empty list, in rule order."""
    def missing(empties: Column) -> Column:
        return F.filter(F.col("_required"), lambda n: F.coalesce(F.try_element_at(empties, n), F.lit(False)))
    # As the only item of an array the map is built once for the row, not once for each required name.
    return F.get(F.transform(F.array(_empty_map(offers)), missing), 0)


def check_required(offers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per offer: the required fields that are empty (contract normalised first)."""
    normalised = offers.withColumn("contractKind", normalize_contract(F.col("contractKind")))
    with_rules = with_required(normalised, profiles)
    return with_rules.select("page_id", "provider", missing_fields(with_rules).alias("missing"))


def validate_offers(offers: DataFrame, profiles: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Normalise the contract, then check; adds ``reject_code``/``reject_detail``.

    Order: required fields (detail: names joined with ','), then a parsed
    date (detail: the date text), then job kind exactly ``Temps plein`` or
    ``Temps partiel`` (detail: the value).  A whitespace-only value counts as
    present.  ``keep`` names extra input columns to carry through.
    """
    normalised = offers.withColumn("contractKind", normalize_contract(F.col("contractKind")))
    with_rules = with_required(normalised, profiles)
    missing = missing_fields(with_rules)
    checked = with_rules.withColumn("_missing", missing)
    job_ok = F.coalesce(F.col("jobKind").isin(FULL_TIME, PART_TIME), F.lit(False))
    code = (F.when(F.size("_missing") > 0, F.lit(MISSING_FIELDS))
            .when(F.col("date").isNull(), F.lit(BAD_DATE))
            .when(~job_ok, F.lit(BAD_JOB_KIND)))
    detail = (F.when(F.size("_missing") > 0, F.array_join("_missing", ","))
              .when(F.col("date").isNull(), F.col("date_raw"))
              .when(~job_ok, F.col("jobKind")))
    return checked.withColumns({"reject_code": code, "reject_detail": detail}) \
        .select(*VALIDATED_COLUMNS, *(keep or []))


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_code").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_code").isNotNull())


def stamp_offers(accepted_rows: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` to one instant for every row.

    ``now`` of None means the job's start time: ``current_timestamp()`` is
    fixed once per query, so every row gets the same value.
    """
    instant = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return accepted_rows.withColumns({"created_at": instant, "updated_at": instant})


def published_rows(validated: DataFrame, now: dt.datetime | None, keep: list[str] | None = None) -> DataFrame:
    """Accepted rows, stamped, in the published column order, with the extra columns in ``keep``."""
    return stamp_offers(accepted(validated), now).select(*OFFER_COLUMNS, *(keep or []))
