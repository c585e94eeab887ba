"""Landing: copy source tables into the landing zone with their keys first and run lineage.

An entity is a source table with a key and an active-row filter. Landing reads it with its
declared schema, applies the filter (pushed down to the source scan), writes it to its own
landing folder replacing earlier data, and records lineage with row counts taken from
observations on the same write, so nothing is scanned twice.

Large tables can be landed in key-range slices that together cover every row once. Each
finished slice leaves a marker, so an interrupted landing restarts where it stopped and an
unfinished slice is rewritten, never appended.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore import zones
from lakeshore.operators.clean import keys_first
from lakeshore.sources import hadoop_fs
from lakeshore.sources.landed import read_landed
from lakeshore.sources.schemas import LANDED_KEYS

ACTIVE = "statecode = 0"


def default_key(entity: str) -> str:
    """Lower-cased entity name in the singular plus ``id`` (``contacts`` gives ``contactid``)."""
    name = entity.lower()
    if name.endswith("ies"):
        name = name[:-3] + "y"
    elif name.endswith("s"):
        name = name[:-1]
    return name + "id"


@dataclass(frozen=True)
class EntitySpec:
    """A source table to land: its key columns and active-row filter (``None``: all rows)."""

    name: str
    keys: Sequence[str] = field(default_factory=tuple)
    active_filter: str | None = ACTIVE

    def key_columns(self) -> list[str]:
        return list(self.keys) if self.keys else [default_key(self.name)]


# CRM tables landed by the CRM landing job, each with its key and filter. Opportunities are
# deliberately landed whole: history matters for the funnel.
CRM_ENTITIES = [
    EntitySpec("programs", LANDED_KEYS["programs"], None),
    EntitySpec("program_types", LANDED_KEYS["program_types"], None),
    EntitySpec("schools", LANDED_KEYS["schools"], ACTIVE),
    EntitySpec("program_schools", LANDED_KEYS["program_schools"], None),
    EntitySpec("program_groups", LANDED_KEYS["program_groups"], ACTIVE),
    EntitySpec("option_labels", LANDED_KEYS["option_labels"], None),
    EntitySpec("contacts", LANDED_KEYS["contacts"], ACTIVE),
    EntitySpec("experiences", LANDED_KEYS["experiences"], ACTIVE),
    EntitySpec("opportunities", LANDED_KEYS["opportunities"], None),
    EntitySpec("fellowships", LANDED_KEYS["fellowships"], ACTIVE),
]

# ERP tables: composite keys, no filter.
ERP_ENTITIES = [
    EntitySpec("ledger_accounts", ("DATAAREAID", "ACCOUNTNUM"), None),
    EntitySpec("ledger_trans", ("DATAAREAID", "RECID"), None),
]

# Members of the ledger's dimensions, landed by a job of their own: they change rarely and
# several reports need them before the postings are in.
ERP_DIMENSIONS = EntitySpec("ledger_dimensions", LANDED_KEYS["ledger_dimensions"], None)

LANDING_RESULT = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_landed", T.LongType()),
        T.StructField("run_id", T.StringType()),
    ]
)

LINEAGE_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("process", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("code_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_landed", T.LongType()),
    ]
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def land_entity(
    source: DataFrame,
    spec: EntitySpec,
    target: str,
    active_filter: str | None | bool = True,
) -> tuple[int, int]:
    """Land ``source`` under ``spec`` into ``target`` (replacing it); returns (read, landed).

    ``active_filter=True`` uses the spec's filter, ``None``/``False`` lands every row and a
    string overrides the filter. The filter reaches the source, so inactive rows are not
    fetched; where there is one, the source's rows are counted apart, without their columns.
    """
    rule = spec.active_filter if active_filter is True else (active_filter or None)
    landed_obs = Observation(f"landed_{uuid.uuid4().hex}")
    rows = source.where(F.expr(rule)) if rule else source
    rows = keys_first(rows, spec.key_columns()).observe(landed_obs, F.count(F.lit(1)).alias("n"))
    rows.write.mode("overwrite").parquet(target)
    landed = int(landed_obs.get["n"])
    return (source.count() if rule else landed), landed


def _record_entity_lineage(
    spark: SparkSession, zone_root: str, entity: str, process: str, run_id: str, code_name: str,
    started: dt.datetime, ended: dt.datetime, read: int, landed: int,
) -> None:
    row = spark.createDataFrame([(entity, process, run_id, started, ended, code_name, read, landed)], LINEAGE_SCHEMA)
    # One lineage folder per entity, replaced on rerun together with the data it describes.
    row.coalesce(1).write.mode("overwrite").parquet(os.path.join(zone_root, "_lineage", entity))


def land_entities(
    spark: SparkSession,
    data_dir: str,
    specs: Sequence[EntitySpec],
    process: str,
    run_id: str,
    zone: str = "landing",
    parallel: int = 4,
) -> DataFrame:
    """Land each entity into ``zone`` with lineage; one result row per entity.

    Entities are independent, so up to ``parallel`` of them are landed at the same time
    as concurrent Spark jobs; small tables then do not leave the cluster idle.
    """
    zone_root = os.path.join(zones.lake_root(spark), zone)

    def land(spec: EntitySpec) -> tuple[str, int, int, str]:
        started = _now()
        read, landed = land_entity(read_landed(spark, data_dir, spec.name), spec, os.path.join(zone_root, spec.name))
        _record_entity_lineage(
            spark, zone_root, spec.name, process, run_id, f"lakeshore.sources.landing.{process}", started, _now(), read, landed
        )
        return (spec.name, read, landed, run_id)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(land, specs))
    return spark.createDataFrame(results, LANDING_RESULT)


def crm_landing(spark: SparkSession, data_dir: str, run_id: str = "crm-landing") -> DataFrame:
    """Land every CRM table with its own active-row filter and one lineage row per table."""
    return land_entities(spark, data_dir, CRM_ENTITIES, "crm_landing", run_id)


def erp_landing(spark: SparkSession, data_dir: str, run_id: str = "erp-landing") -> DataFrame:
    """Land the chart of accounts and the ledger postings, composite keys first, all rows."""
    return land_entities(spark, data_dir, ERP_ENTITIES, "erp_landing", run_id)


def erp_dimension_landing(spark: SparkSession, data_dir: str, run_id: str = "erp-dimension-landing") -> DataFrame:
    """Land the members of the ledger's dimensions, composite key first, all rows."""
    return land_entities(spark, data_dir, [ERP_DIMENSIONS], "erp_dimension_landing", run_id)


def land_from_database(
    spark: SparkSession,
    url: str,
    spec: EntitySpec,
    driver: str | None = None,
    slice_column: str | None = None,
    n_slices: int = 8,
    table: str | None = None,
    run_id: str = "database-landing",
    zone: str = "landing",
) -> tuple[int, int]:
    """Land one database table: parallel JDBC slices, active filter pushed into the query.

    With ``slice_column`` (numeric) the table is read in ``n_slices`` ranges whose outer
    ranges are open and whose first range also takes null keys, so the slices hold every
    row once. The filter is a Catalyst predicate on the JDBC relation, so it reaches the
    database's WHERE clause. Returns (rows read, rows landed) and records lineage.
    """
    from lakeshore.sources import jdbc

    zone_root = os.path.join(zones.lake_root(spark), zone)
    started = _now()
    source = jdbc.read_table(spark, url, table or spec.name, driver, slice_column=slice_column, num_slices=n_slices)
    read, landed = land_entity(source, spec, os.path.join(zone_root, spec.name))
    _record_entity_lineage(
        spark, zone_root, spec.name, "database_landing", run_id, "lakeshore.sources.landing.land_from_database",
        started, _now(), read, landed,
    )
    return read, landed


def active_entity_ingest(
    spark: SparkSession, data_dir: str, entity: str = "contacts", active_filter: str | None | bool = True
) -> DataFrame:
    """Land one CRM entity's active rows (default ``statecode = 0``) with its key first.

    They go to a folder of their own, apart from the entity's table of the CRM landing.
    """
    spec = EntitySpec(entity)
    target = zones.zone_path(spark, "landing", f"{entity}_active")
    land_entity(read_landed(spark, data_dir, entity), spec, target, active_filter)
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------------------
# Slices


def range_slice_predicates(column: str, bounds: Sequence[int]) -> list[str]:
    """Disjoint SQL predicates on ``column`` covering every value, and null, exactly once.

    ``bounds`` are sorted cut points: the first slice is open below, the last open above,
    so extreme values always fall in a slice.
    """
    cuts = sorted(set(int(b) for b in bounds))
    if not cuts:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds = [f"{column} < {cuts[0]}"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(cuts, cuts[1:])]
    preds.append(f"{column} >= {cuts[-1]}")
    preds.append(f"{column} IS NULL")
    return preds


def slice_bounds(df: DataFrame, column: str, n_slices: int, rel_error: float = 0.001) -> list[int]:
    """Cut points that split ``column`` into about ``n_slices`` equal slices.

    Only ``n_slices - 1`` quantiles reach the driver, whatever the table size.
    """
    if n_slices <= 1:
        return []
    probs = [i / n_slices for i in range(1, n_slices)]
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull()).approxQuantile("v", probs, rel_error)
    lo, hi = -(2**63), 2**63 - 1
    return sorted(set(min(max(int(v), lo), hi) for v in values))


def slice_index(column: str, bounds: Sequence[int]):
    """Slice number of each row under ``range_slice_predicates(column, bounds)``."""
    cuts = sorted(set(int(b) for b in bounds))
    c = F.col(column)
    expr = F.when(c.isNull(), F.lit(len(cuts) + 1))
    for i, cut in enumerate(cuts):
        expr = expr.when(c < cut, F.lit(i))
    return expr.otherwise(F.lit(len(cuts)))


def composite_key_ingest(
    spark: SparkSession, data_dir: str, entity: str = "ledger_trans", slice_column: str = "RECID", n_slices: int = 8
) -> DataFrame:
    """Land all rows of an ERP table, key columns first, in key-range slices.

    The slices are the disjoint ranges of ``range_slice_predicates`` (open-ended at both
    extremes, plus a slice for null keys), so together they hold every row exactly once.
    A Parquet source is read once and each row tagged with its slice, which becomes a
    partition of the landed table; a database source would read the same predicates as
    parallel JDBC partitions instead (``jdbc.read_table``).
    """
    spec = next(s for s in ERP_ENTITIES if s.name == entity)
    source = read_landed(spark, data_dir, entity)
    target = zones.zone_path(spark, "landing", f"{entity}_slices")
    bounds = slice_bounds(source, slice_column, n_slices)
    tagged = keys_first(source, spec.key_columns()).withColumn("slice", slice_index(slice_column, bounds))
    tagged.write.mode("overwrite").partitionBy("slice").parquet(target)
    cols = [*spec.key_columns(), *[c for c in source.columns if c not in spec.key_columns()]]
    return spark.read.parquet(target).select(*cols)


def resumable_landing(
    source: DataFrame,
    target: str,
    progress: str,
    slice_column: str,
    keys: Sequence[str],
    n_slices: int = 8,
    only_slices: Sequence[int] | None = None,
) -> list[int]:
    """Land ``source`` slice by slice, skipping slices a previous run finished.

    The slice plan is stored in ``progress`` on the first run and reused by every restart,
    so slice boundaries never move. Each attempt at a slice writes a folder of its own,
    ``target/slice=<i>/attempt=<id>``, and then commits it with a marker naming that
    folder; output of an interrupted attempt is never committed, so it is never read and
    never appended to. ``only_slices`` restricts a run to some slices. Returns the slices
    landed by this call.
    """
    spark = source.sparkSession
    plan_path = os.path.join(progress, "plan.json")
    plan_text = hadoop_fs.read_text(spark, plan_path)
    if plan_text is None:
        preds = range_slice_predicates(slice_column, slice_bounds(source, slice_column, n_slices))
        hadoop_fs.write_text(spark, plan_path, json.dumps(preds))
    else:
        preds = json.loads(plan_text)
    done = set(hadoop_fs.list_names(spark, os.path.join(progress, "done")))
    landed = []
    for i, pred in enumerate(preds):
        if f"slice-{i}" in done or (only_slices is not None and i not in only_slices):
            continue
        attempt = os.path.join(target, f"slice={i}", f"attempt={uuid.uuid4().hex}")
        keys_first(source.where(F.expr(pred)), keys).write.mode("errorifexists").parquet(attempt)
        hadoop_fs.write_text(spark, os.path.join(progress, "done", f"slice-{i}"), attempt)
        landed.append(i)
    return landed


def read_slices(spark: SparkSession, progress: str, schema: T.StructType) -> DataFrame:
    """The landed table: the committed attempt of every finished slice."""
    done = os.path.join(progress, "done")
    folders = [hadoop_fs.read_text(spark, os.path.join(done, name)) for name in hadoop_fs.list_names(spark, done)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
