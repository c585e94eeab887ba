"""Latest-wins merges of extracts into a persistent keyed table.

The table is a set of immutable Parquet folders ``<table>/v=<n>-<id>`` plus a small
``_current`` marker naming the committed ones. A merge keeps the greatest version column per
key of its batch and adds the result in a folder of its own, so it costs what the batch
costs, not what the table does; readers keep the greatest version over all folders. Every
few merges the folders are combined into one. The marker is moved last: a merge that dies
half-way leaves an uncommitted folder that no reader ever opens and nothing deletes, and
replaying a batch changes nothing because an equal or older version never wins. Readers
always see one consistent version.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeshore.operators.versions import latest_per_key
from lakeshore.sources import hadoop_fs

_MARKER = "_current"
# Folders that a reader combines at most; the next merge makes them one.
MOST_FOLDERS = 16


def _committed(spark: SparkSession, table: str) -> dict | None:
    text = hadoop_fs.read_text(spark, os.path.join(table, _MARKER))
    if not text:
        return None
    if text.startswith("{"):
        return json.loads(text)
    # Markers used to name the number and the only folder.
    number, folder = text.split(" ", 1)
    return {"number": int(number), "folders": [folder], "rule": None}


def committed_version(spark: SparkSession, table: str) -> int | None:
    c = _committed(spark, table)
    return c["number"] if c else None


def _read(spark: SparkSession, table: str, committed: dict, schema: T.StructType | None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    rows = reader.parquet(*[os.path.join(table, folder) for folder in committed["folders"]])
    if len(committed["folders"]) == 1:
        return rows
    return latest_per_key(rows, committed["rule"]["keys"], committed["rule"]["version"])


def read_current(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The committed version of the table, or ``None`` before the first merge."""
    c = _committed(spark, table)
    return None if c is None else _read(spark, table, c, schema)


def merge_latest(batch: DataFrame, table: str, keys: Sequence[str], version: str) -> int:
    """Merge ``batch`` into ``table`` keeping, per key, the row with the greatest ``version``.

    Rows that tie on key and version must be identical (repeated extracts). Returns the
    committed version number.
    """
    spark = batch.sparkSession
    committed = _committed(spark, table) or {"number": 0, "folders": [], "rule": None}
    rule = {"keys": list(keys), "version": version, "columns": batch.schema.simpleString()}
    kept = committed["folders"]
    # Folders of other keys or columns cannot be read together with the new one.
    if kept and (len(kept) >= MOST_FOLDERS or committed["rule"] != rule):
        current = _read(spark, table, committed, batch.schema)
        batch, kept = current.unionByName(batch.select(*current.columns)), []
    n = committed["number"] + 1
    folder = f"v={n}-{uuid.uuid4().hex}"
    latest_per_key(batch, list(keys), version).write.mode("errorifexists").parquet(os.path.join(table, folder))
    marker = {"number": n, "folders": [*kept, folder], "rule": rule}
    hadoop_fs.write_text(spark, os.path.join(table, _MARKER), json.dumps(marker))
    return n
