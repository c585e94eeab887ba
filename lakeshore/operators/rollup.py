"""Aggregations: table profiles, key-set membership, list aggregates and top-N pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators import sequence


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark SQL type name, non-null count, and the row count.

    All counts come from one aggregate pass; the per-column rows are then unpivoted.
    """
    spark = df.sparkSession
    names = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(c)).alias(f"__c{i}") for i, c in enumerate(names)],
    )
    long = counts.unpivot(
        ids=["__rows"], values=[f"__c{i}" for i in range(len(names))], variableColumnName="__col", valueColumnName="non_null"
    )
    meta = spark.createDataFrame(
        [(i + 1, f"__c{i}", f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        T.StructType(
            [
                T.StructField("position", T.IntegerType()),
                T.StructField("__col", T.StringType()),
                T.StructField("column_name", T.StringType()),
                T.StructField("data_type", T.StringType()),
            ]
        ),
    )
    return meta.join(long, "__col").select(
        "position", "column_name", "data_type", F.col("non_null").cast("long"), F.col("__rows").cast("long").alias("rows")
    )


def key_set_membership(a: DataFrame, b: DataFrame, key: str, in_a: str = "in_a", in_b: str = "in_b") -> DataFrame:
    """Members of either key set with a flag per set; null is a member equal to itself.

    A union and a group-by (which groups nulls together) rather than an outer join, so
    the work is one partial aggregate.
    """
    tagged = a.select(F.col(key), F.lit(True).alias("__a"), F.lit(False).alias("__b")).unionByName(
        b.select(F.col(key), F.lit(False).alias("__a"), F.lit(True).alias("__b"))
    )
    return tagged.groupBy(key).agg(F.bool_or("__a").alias(in_a), F.bool_or("__b").alias(in_b))


def sorted_text_list(values: Column, sep: str = ", ") -> Column:
    """Aggregate: values sorted by code point, repeats kept, joined; null when there are none."""
    items = F.array_sort(F.collect_list(values))
    return F.when(F.size(items) > 0, F.array_join(items, sep))


def top_n_pivot(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    n: int,
    fields: dict[str, str],
) -> DataFrame:
    """Spread the first ``n`` rows per key into numbered columns.

    ``fields`` maps a source column to an output name pattern holding ``{k}`` (the rank).
    The ranking keeps only ``n`` rows per key, so each key's list of ranked rows holds at
    most ``n`` items; it is gathered with a hash-based object aggregate and the numbered
    columns are read from it by rank, a fixed set of columns rather than a data-dependent
    pivot.
    """
    ranked = sequence.top_n_per_key(df, [key], order, n, "__rank")
    packed = ranked.groupBy(key).agg(
        F.collect_list(F.struct(F.col("__rank").alias("rank"), *[F.col(c) for c in fields])).alias("__ranked")
    )
    def has_rank(k: int):
        return lambda x: x["rank"] == k

    cols = []
    for k in range(1, n + 1):
        slot = F.get(F.filter("__ranked", has_rank(k)), 0)
        for src, pattern in fields.items():
            cols.append(slot[src].alias(pattern.format(k=k)))
    return packed.select(key, *cols)
