"""Scans of landed tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeshore.sources.schemas import LANDED_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema (no inference)."""
    reader = spark.read
    schema = LANDED_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_landed(spark, data_dir, n) for n in names]
