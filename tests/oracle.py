"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, dict_is_struct: bool = False):
    """Comparable form of a value. DuckDB returns structs as dicts, Spark as Rows."""
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        if dict_is_struct:
            return tuple(_norm(x, True) for x in v.values())
        return frozenset((_norm(k), _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, dict_is_struct) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df: DataFrame) -> Counter:
    return Counter(_norm(tuple(r)) for r in df.collect())


def sql_rows(data_dir: str, sql: str) -> Counter:
    con = duck(data_dir)
    try:
        return Counter(_norm(tuple(r), True) for r in con.execute(sql).fetchall())
    finally:
        con.close()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    got, want = spark_rows(df), sql_rows(data_dir, sql)
    if got != want:
        extra = str(list((got - want).items())[:3])[:1500]
        missing = str(list((want - got).items())[:3])[:1500]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
