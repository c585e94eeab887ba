"""Latest-version selection and duplicate control for snapshot extracts.

Extracts overlap: a record can arrive several times and in several versions. These
operators reduce an extract to its current state per key without collecting anything to
the driver: one shuffle on the key, then a per-key ``row_number``. Spark inserts a partial
``WindowGroupLimit`` before the exchange, so repeated versions are already thinned out on
the map side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__version_rank"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version: str,
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """Keep, per key, the row with the greatest ``version`` value (nulls rank last)."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last(), *tie_breakers)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop whole-row duplicates; nulls compare equal.

    Where rows that share a key are whole copies (repeated extracts), this is also the
    one-row-per-key reduction: grouping on all columns is a plain hash aggregate with
    map-side combining, cheaper than ranking versions.
    """
    return df.distinct()


def best_known(
    df: DataFrame, keys: Sequence[str], values: Mapping[str, tuple[Column, Column]], newest: str, tie: str
) -> DataFrame:
    """One row per key in which each value comes from its own best row.

    ``values`` maps a new column to its expression and the condition under which a row may
    give it. Of those rows the one with the greatest ``newest`` wins (nulls rank last), then
    the smallest ``tie``; a value is null if no row may give it. All values come from one
    partial aggregate, so a large group is reduced before it is shuffled.
    """
    # The smallest rank wins: rows with a time first, from the latest back.
    rank = F.struct(F.col(newest).isNull().alias("unknown"), (-F.unix_micros(newest)).alias("age"), F.col(tie).alias("tie"))
    picked = [F.min_by(value, F.when(allowed, rank)).alias(name) for name, (value, allowed) in values.items()]
    return df.groupBy(*keys).agg(*picked)
