"""Physical plans: pages are repaired once per job, no job pairs every row
with every row, and scans read only the columns and rows a job needs."""

from __future__ import annotations

import re

import pytest

from jobfeed.operators.extract import BUILT_IN
from jobfeed.plans import queries as Q


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("layout", BUILT_IN)
def test_lookups_find_elements_in_one_step(layout):
    assert not [path for path in BUILT_IN[layout].paths.values() if "//" in path]


def test_emptiness_of_fields_is_told_once_for_a_row(spark, tiny_dir):
    assert "transform(array(map(" in plan_of(Q.check_required(spark, tiny_dir))


def test_extraction_scan_is_pruned_and_filtered(spark, tiny_dir):
    plan = plan_of(Q.extract_offers(spark, tiny_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "html#" in line]
    assert len(scans) == 1
    read = {c.split("#")[0] for c in re.search(r"FileScan parquet \[([^\]]*)\]", scans[0]).group(1).split(",")}
    assert read == {"page_id", "provider", "role", "url", "status", "fetched_at", "html"}
    filters = re.search(r"DataFilters: \[(.*)", scans[0]).group(1)
    assert re.search(r"\(role#[0-9]+ = detail\)", filters) and re.search(r"isnotnull\(html#[0-9]+\)", filters)
