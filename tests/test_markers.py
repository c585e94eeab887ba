"""Markers of committed data, lineage times and number texts."""

import datetime as dt
import os
import time

import pytest

from lakeshore.functions.text import whole_number_text_to_long
from lakeshore.operators.upsert import MOST_FOLDERS, committed_version, merge_latest, read_current
from lakeshore.sources import hadoop_fs


def test_emptied_marker_stops_a_merge(spark, tmp_path):
    table = str(tmp_path / "table")
    merge_latest(spark.range(100).selectExpr("id", "1 as version"), table, ["id"], "version")
    merge_latest(spark.range(99, 101).selectExpr("id", "2 as version"), table, ["id"], "version")
    assert read_current(spark, table).count() == 101
    assert [n for n in os.listdir(table) if n.endswith("_current")] == ["_current"]
    hadoop_fs.write_text(spark, f"{table}/_current", "")
    with pytest.raises(ValueError, match="is empty"):
        merge_latest(spark.range(1).selectExpr("id", "3 as version"), table, ["id"], "version")


def test_a_merge_writes_its_batch_and_not_the_whole_table(spark, tmp_path):
    table = str(tmp_path / "table")
    merge_latest(spark.range(1000).selectExpr("id", "1 as version"), table, ["id"], "version")
    for n in range(2, MOST_FOLDERS + 3):
        before = set(os.listdir(table))
        merge_latest(spark.range(n, n + 2).selectExpr("id", f"{n} as version"), table, ["id"], "version")
        (folder,) = {f for f in os.listdir(table) if f.startswith("v=")} - before
        # Once in a while a merge combines all folders.
        assert spark.read.parquet(f"{table}/{folder}").count() == (1000 if n == MOST_FOLDERS + 1 else 2)
        got = {r.id: r.version for r in read_current(spark, table).collect()}
        assert len(got) == 1000 and [got[i] for i in (0, 2, n, n + 1, n + 2)] == [1, 2, n, n, 1]
    assert committed_version(spark, table) == MOST_FOLDERS + 2


def test_merges_go_on_from_a_marker_that_names_one_folder(spark, tmp_path):
    table = str(tmp_path / "table")
    spark.range(3).selectExpr("id", "1 as version").write.parquet(f"{table}/v=7-a")
    hadoop_fs.write_text(spark, f"{table}/_current", "7 v=7-a")
    assert read_current(spark, table).count() == 3
    assert merge_latest(spark.range(2, 4).selectExpr("id", "2 as version"), table, ["id"], "version") == 8
    assert sorted(map(tuple, read_current(spark, table).collect())) == [(0, 1), (1, 1), (2, 2), (3, 2)]


def test_texts_of_fractions_are_not_whole_numbers(spark):
    texts = ["12.0", "12", "12.000000001", "-3.", "1.5", "1.5e1", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(whole_number_text_to_long("t")).collect()] == [12, 12, None, -3, None, 15, None, None]
