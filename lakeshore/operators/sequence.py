"""Ordering operators: numbering within groups, top-N per key, interval merging and
global positions.

Everything here is partitioned: per-group windows shuffle on the group key only, and the
global numbering never funnels a table through one task (see ``global_row_number``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from lakeshore import zones

_B = "__bucket"
_N = "__bucket_rows"
_OFF = "__bucket_offset"
_RN = "__rank"
_TIE = "__tie"


def number_in_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "seq"
) -> DataFrame:
    """Number the rows of each group 1, 2, ... in ``order``, without gaps."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank"
) -> DataFrame:
    """Keep the first ``n`` rows per key in ``order``, with their 1-based rank.

    ``row_number() <= n`` lets Spark add a partial per-key limit before the shuffle.
    """
    return number_in_group(df, keys, order, rank).where(F.col(rank) <= n)


def best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The single first row per key in ``order``."""
    return top_n_per_key(df, keys, order, 1, _RN).drop(_RN)


def merge_intervals(
    df: DataFrame, key: str, start: str, end: str, seg_start: str = "seg_start", seg_end: str = "seg_end"
) -> DataFrame:
    """Reduce half-open ranges ``[start, end)`` per key to maximal disjoint segments.

    A range opens a new segment when it starts after the running maximum of all earlier
    ends of its key (sorted by start); the running maximum, not the previous row's end,
    keeps a range that contains later ones open, and ranges that touch share a segment.
    Empty or reversed ranges and null bounds must be removed by the caller.

    Of all ranges with one start only the longest matters, so these are reduced by a partial
    aggregate first. With dates as bounds, a key then has no more ranges than the calendar
    has days, however many rows it had.
    """
    longest = df.groupBy(key, start).agg(F.max(end).alias(end))
    w = Window.partitionBy(key).orderBy(start)
    prior_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = longest.withColumn("__opens", F.when(prior_end.isNull() | (F.col(start) > prior_end), 1).otherwise(0))
    seg = flagged.withColumn("__seg", F.sum("__opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return seg.groupBy(key, "__seg").agg(F.min(start).alias(seg_start), F.max(end).alias(seg_end)).drop("__seg")


def covered_days(segments: DataFrame, key: str, seg_start: str = "seg_start", seg_end: str = "seg_end", name: str = "days") -> DataFrame:
    """Days covered per key by disjoint segments."""
    return segments.groupBy(key).agg(
        F.sum(F.datediff(seg_end, seg_start)).cast("long").alias(name)
    )


def _in_range_buckets(df: DataFrame, order: Sequence[Column], buckets: int | None) -> DataFrame:
    """Range-partition rows on ``order`` and a random tie-breaker; ``__bucket`` is the partition.

    A checkpoint pins the buckets, so that the sampled bounds cannot change between passes.
    The tie-breaker spreads a key that is repeated a huge number of times over several buckets.
    """
    zones.checkpoint_root(df.sparkSession)
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tied = df.withColumn(_TIE, F.rand(7))
    return tied.repartitionByRange(n, *order, F.col(_TIE)).withColumn(_B, F.spark_partition_id()).checkpoint(eager=True)


def global_row_number(
    df: DataFrame,
    order: Sequence[str],
    name: str = "row_num",
    first: int | None = None,
    last: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Number all rows 1..n in ascending ``order`` (nulls first), optionally keeping only
    rows numbered ``first..last``.

    A window without a partition would move the whole table into one task. Instead the
    rows are range-partitioned on the order columns into ``buckets`` partitions, pinned
    with a checkpoint so the sampled bounds cannot change between passes, and counted per
    bucket. The running sum of those counts (one row per bucket) gives each bucket's
    offset. Each partition is then sorted locally and numbered in place, so after the range
    shuffle no further exchange is needed; buckets outside a requested page are dropped
    before any sorting. A random tie-breaker (pinned by the checkpoint) follows the order
    columns, so even one key repeated a huge number of times spreads over several buckets;
    its rows still get consecutive numbers.
    """
    order_cols = [F.col(c).asc_nulls_first() for c in order]
    sort_cols = [*order_cols, F.col(_TIE)]
    ranged = _in_range_buckets(df, order_cols, buckets)
    counts = ranged.groupBy(_B).agg(F.count(F.lit(1)).alias(_N))
    offsets = counts.withColumn(
        _OFF,
        F.coalesce(
            F.sum(_N).over(Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    if first is not None:
        offsets = offsets.where(F.col(_OFF) + F.col(_N) >= first)
    if last is not None:
        offsets = offsets.where(F.col(_OFF) < last)
    # One row per bucket: a side bounded by the bucket count, so it is broadcast and the
    # range-partitioned side keeps its partitions.
    kept = ranged.join(F.broadcast(offsets.select(_B, _OFF)), _B)
    local = kept.sortWithinPartitions(*sort_cols)
    in_partition = (
        F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33) + 1
    )
    numbered = local.withColumn(name, (in_partition + F.col(_OFF)).cast("long"))
    if first is not None:
        numbered = numbered.where(F.col(name) >= first)
    if last is not None:
        numbered = numbered.where(F.col(name) <= last)
    return numbered.drop(_B, _OFF, _TIE)


def number_in_large_groups(
    df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "seq", buckets: int | None = None
) -> DataFrame:
    """Number rows 1, 2, ... within each group in ascending ``order`` (nulls first), for any group size.

    Rows are range-partitioned on (group, order), which splits a large group over several
    buckets, and numbered within each bucket. Only the first group of a bucket can have rows
    in earlier ones; a table of one row per bucket carries their number.
    """
    ranged = _in_range_buckets(df, [F.col(c).asc_nulls_first() for c in [*group, *order]], buckets)
    return _numbered(ranged, group, order, name).drop(_B, _TIE)


def running_total(
    df: DataFrame, group: Sequence[str], order: Sequence[str], amount: str, name: str, buckets: int | None = None
) -> DataFrame:
    """Add the total of ``amount`` over the rows of each group up to and including each row, for any group size.

    Rows are ordered by ``order`` (nulls first) and range-partitioned as in
    ``number_in_large_groups``. Null amounts count as 0.
    """
    ranged = _in_range_buckets(df, [F.col(c).asc_nulls_first() for c in [*group, *order]], buckets)
    value = F.coalesce(F.col(amount), F.lit(0))
    so_far = F.sum(value).over(_within_bucket(group, order).rowsBetween(Window.unboundedPreceding, 0))
    told = _with_earlier_total(ranged, group, value)
    return told.withColumn(name, so_far + F.coalesce(_OFF, F.lit(0))).drop(_B, _OFF, _TIE)


def _numbered(ranged: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    told = _with_earlier_total(ranged, group, F.lit(1))
    within = F.row_number().over(_within_bucket(group, order))
    return told.withColumn(name, (within + F.coalesce(_OFF, F.lit(0))).cast("int")).drop(_OFF)


def _with_earlier_total(ranged: DataFrame, group: Sequence[str], amount: Column) -> DataFrame:
    """Add the total of ``amount``, which is never null, over the group's rows in earlier buckets; null without any."""
    whole = F.struct(*group)
    ends = ranged.groupBy(_B).agg(F.min(whole).alias("__low"), F.max(whole).alias("__high"))
    in_last = ranged.join(F.broadcast(ends), _B).where(whole.eqNullSafe(F.col("__high")))
    in_last = in_last.groupBy(_B).agg(F.first("__high").alias("__group"), F.sum(amount).alias(_N))
    firsts = ends.select(_B, F.col("__low").alias("__group"), F.lit(None).cast(in_last.schema[_N].dataType).alias(_N))
    earlier = Window.partitionBy("__group").orderBy(_B).rangeBetween(Window.unboundedPreceding, -1)
    carried = in_last.unionByName(firsts).withColumn(_OFF, F.sum(_N).over(earlier)).where(F.col(_N).isNull())
    told = ranged.join(F.broadcast(carried.select(_B, "__group", _OFF)), _B)
    return told.withColumn(_OFF, F.when(whole.eqNullSafe(F.col("__group")), F.col(_OFF))).drop("__group")


def _within_bucket(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(_B, *group).orderBy(*[F.col(c).asc_nulls_first() for c in order], _TIE)


def with_neighbours(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    seq: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add columns of the rows before and after each row of its group, for any group size.

    ``previous`` and ``following`` map new column names to the columns they are taken from;
    they are null where the group has no such row. Rows are ordered by ``order`` (nulls
    first); ``seq`` names a column for the row's number in its group, if wanted.

    Rows are range-partitioned as in ``number_in_large_groups``. A bucket's first and last
    rows find their neighbours in a table of one row per bucket.
    """
    ranged = _in_range_buckets(df, [F.col(c).asc_nulls_first() for c in [*group, *order]], buckets)
    out = _numbered(ranged, group, order, seq) if seq else ranged
    whole, place = F.struct(*group), F.struct(*group, *order, _TIE)
    by_bucket = Window.orderBy(_B)
    for wanted, beside, nearest in ((previous, F.lag, F.max_by), (following, F.lead, F.min_by)):
        if not wanted:
            continue
        values = F.struct(*[F.col(source).alias(name) for name, source in wanted.items()])
        edge = ranged.groupBy(_B).agg(nearest(F.struct(whole.alias("g"), values.alias("v")), place).alias("__edge"))
        edge = edge.withColumn("__edge", beside("__edge").over(by_bucket))
        out = out.join(F.broadcast(edge), _B).withColumn("__beside", beside(values).over(_within_bucket(group, order)))
        across = F.when(whole.eqNullSafe(F.col("__edge.g")), F.col("__edge.v"))
        out = out.withColumn("__beside", F.coalesce("__beside", across))
        out = out.withColumns({name: F.col("__beside")[name] for name in wanted}).drop("__edge", "__beside")
    return out.drop(_B, _TIE)


def with_last_known(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    since: str,
    values: Mapping[str, str],
    buckets: int | None = None,
) -> DataFrame:
    """Add columns of the version of ``key`` that was the last one known at each row's time ``at``.

    ``versions`` holds one row per key and time ``since``; ``values`` maps new column names to
    its columns. A version known at the very moment counts. Columns are null where no version
    is that old, and a version's own nulls stay null. All rows of ``df`` are kept.

    Rows and versions are put in order together, range-partitioned on (key, time), which
    splits a key that owns many rows over several buckets. Within a bucket the last version is
    carried forward; a table of one row per bucket carries it into the next one. So neither
    side is joined, and later versions never reach a row.
    """
    own = F.struct(*[F.col(c) for c in df.columns])
    known = F.struct(*[F.col(source).alias(name) for name, source in values.items()])
    facts = df.select(F.col(key).alias("key"), F.col(at).alias("time"), F.lit(1).alias("kind"), own.alias("row"))
    facts = facts.withColumn("known", F.lit(None).cast(versions.select(known.alias("k")).schema["k"].dataType))
    told = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("key"), F.col(since).alias("time"), F.lit(0).alias("kind"), known.alias("known")
    )
    # Of equal times, versions (kind 0) come first.
    order = ["key", "time", "kind"]
    both = facts.unionByName(told, allowMissingColumns=True)
    ranged = _in_range_buckets(both, [F.col(c).asc_nulls_first() for c in order], buckets)

    # What each bucket knows last of its last key goes to the buckets that begin with that key.
    ends = ranged.groupBy(_B).agg(F.min(F.struct("key")).alias("low"), F.max(F.struct("key")).alias("high"))
    in_last = ranged.join(F.broadcast(ends), _B).where(F.struct("key").eqNullSafe(F.col("high")) & F.col("known").isNotNull())
    in_last = in_last.groupBy(_B).agg(F.first("high").alias("group"), F.max_by("known", "time").alias("carried"))
    firsts = ends.select(_B, F.col("low").alias("group"), F.lit(None).cast(in_last.schema["carried"].dataType).alias("carried"))
    tagged = in_last.withColumn("opens", F.lit(False)).unionByName(firsts.withColumn("opens", F.lit(True)))
    earlier = Window.partitionBy("group").orderBy(_B).rangeBetween(Window.unboundedPreceding, -1)
    carried = tagged.withColumn("carried", F.last("carried", ignorenulls=True).over(earlier)).where("opens").drop("opens")

    so_far = Window.partitionBy(_B, "key").orderBy(F.col("time").asc_nulls_first(), "kind").rowsBetween(Window.unboundedPreceding, 0)
    out = ranged.withColumn("known", F.last("known", ignorenulls=True).over(so_far)).where("kind = 1")
    before = F.when(F.struct("key").eqNullSafe(F.col("group")), F.col("carried"))
    out = out.join(F.broadcast(carried), _B).withColumn("known", F.coalesce("known", before))
    return out.select("row.*", *[F.col("known")[name].alias(name) for name in values])


def sort_with_position(df: DataFrame, order: Sequence[str], pos: str = "pos") -> DataFrame:
    """Whole-table ascending sort exposed as a position column (nulls last).

    Nulls-last ordering is expressed as a leading null flag, so the range partitioner and
    the per-bucket ranking agree on it.
    """
    flags = {f"__null_{i}": F.col(c).isNull() for i, c in enumerate(order)}
    keyed = df.withColumns(flags)
    sort_cols: list[str] = []
    for i, c in enumerate(order):
        sort_cols += [f"__null_{i}", c]
    return global_row_number(keyed, sort_cols, pos).drop(*flags)


def first_rows(df: DataFrame, order: Sequence[str], n: int, pos: str = "pos") -> DataFrame:
    """The first ``n`` rows in ascending ``order`` (nulls first) with their position.

    This is a distributed top-k: each partition keeps only its best ``n`` rows before they
    are merged. Pages further down come from ``global_row_number``.
    """
    cols = [F.col(c).asc_nulls_first() for c in order]
    # The window runs over the n rows left by the limit.
    return df.orderBy(*cols).limit(n).withColumn(pos, F.row_number().over(Window.orderBy(*cols)).cast("long"))
