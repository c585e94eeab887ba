import glob
import os

import pytest

from lakeshore import zones
from lakeshore.sources import landing
from lakeshore.sources.landed import read_landed
SOURCES = os.path.dirname(landing.__file__)


def _sql(folder, name):
    with open(os.path.join(folder, f"{name}.sql")) as f:
        return f.read()


def test_landing_rerun_replaces_data_and_lineage(spark, small_dir):
    landing.crm_landing(spark, small_dir, run_id="first")
    out = landing.crm_landing(spark, small_dir, run_id="second")
    assert {r.run_id for r in out.collect()} == {"second"}
    root = os.path.join(zones.lake_root(spark), "landing")
    contacts = spark.read.parquet(os.path.join(root, "contacts"))
    assert contacts.columns[0] == "contactid"
    assert contacts.count() == read_landed(spark, small_dir, "contacts").where("statecode = 0").count()
    lineage_rows = spark.read.parquet(os.path.join(root, "_lineage", "contacts")).collect()
    assert [r.run_id for r in lineage_rows] == ["second"]


def test_ingest_without_filter_lands_everything(spark, small_dir):
    out = landing.active_entity_ingest(spark, small_dir, active_filter=None)
    assert out.count() == read_landed(spark, small_dir, "contacts").count()


def test_slice_predicates_cover_extremes_once():
    preds = landing.range_slice_predicates("RECID", [10, 20])
    assert preds == ["RECID < 10", "RECID >= 10 AND RECID < 20", "RECID >= 20", "RECID IS NULL"]
    assert landing.default_key("opportunities") == "opportunityid"
    assert landing.default_key("contacts") == "contactid"


def test_land_dimension_members(spark, odd_dir):
    row = landing.erp_dimension_landing(spark, odd_dir).first()
    source = read_landed(spark, odd_dir, "ledger_dimensions")
    landed = spark.read.parquet(zones.zone_path(spark, "landing", "ledger_dimensions"))
    assert (row.entity, row.rows_read, row.rows_landed) == ("ledger_dimensions", source.count(), source.count())
    assert landed.columns == source.columns and landed.exceptAll(source).count() == 0
