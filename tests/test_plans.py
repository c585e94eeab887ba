"""Physical plan checks: jobs stay in native Spark operators and partition their work."""

import re

import pytest

from lakeshore.plans import admissions
from lakeshore.sources.landed import read_landed


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filters_pushed(spark, small_dir):
    plan = _physical(admissions.funnel(read_landed(spark, small_dir, "opportunities")))
    scan = re.search(r"FileScan parquet \[(.*?)\]", plan).group(1)
    assert "ie_initialcontact" not in scan
    active = read_landed(spark, small_dir, "contacts").where("statecode = 0").select("contactid")
    assert "PushedFilters: [IsNotNull(statecode), EqualTo(statecode,0)]" in _physical(active)
