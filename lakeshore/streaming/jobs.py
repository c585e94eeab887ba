"""Continuous landing jobs on Structured Streaming.

Each job reads new extract files as they appear in a folder (oldest first), keeps its
progress in a checkpoint folder and can be stopped and restarted at any time: the file
source's offset log and the sinks' commit logs make every file count exactly once.
``available_now=True`` processes everything present and stops, which suits scheduled
runs; ``False`` keeps the query running.

Duplicate control across batches is streaming state keyed by the record id. Late rows are
never dropped, so there is no watermark and the state keeps every id seen. On a cluster the
jobs keep that state in RocksDB on the executors' local disks instead of their heaps, unless
the session names another provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakeshore.operators.upsert import merge_latest, read_current
from lakeshore.sources.schemas import LANDED_SCHEMAS

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    # Extract files may arrive in sub-folders of the watched folder.
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def _in_one_process(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def _start(spark: SparkSession, writer) -> StreamingQuery:
    # RocksDB may still be compacting when a local session ends, which aborts its process.
    if _in_one_process(spark) or spark.conf.get(STATE_STORE_CONF, None):
        return writer.start()
    # A query keeps the settings it was started with.
    spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE_CONF)


def _run(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    q = _start(spark, writer.trigger(availableNow=True) if available_now else writer)
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def land_ledger_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Append ledger postings to ``target`` as they arrive, each ``RECID`` once.

    Repeated postings are dropped across batches by keyed state; late postings are kept
    whatever their dates. The Parquet file sink commits each batch exactly once.
    """
    rows = _source(spark, source, LANDED_SCHEMAS["ledger_trans"], files_per_batch).dropDuplicates(["RECID"])
    writer = rows.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint).outputMode("append")
    return _run(spark, writer, available_now)


def read_landed_stream(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMAS["ledger_trans"]).parquet(target)


def track_contact_changes(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert each batch of contact versions into the current-contacts table.

    Every micro-batch is merged latest-wins (``merge_latest``), so a version arriving
    after a newer one changes nothing and a replayed batch is harmless.
    """
    rows = _source(spark, source, LANDED_SCHEMAS["contacts"], files_per_batch).select(
        "contactid", "emailaddress1", "statecode", "modifiedon"
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, table, ["contactid"], "modifiedon")

    writer = rows.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _run(spark, writer, available_now)


def read_current_contacts(spark: SparkSession, table: str) -> DataFrame:
    current = read_current(spark, table)
    if current is None:
        raise ValueError(f"no committed version in {table}")
    return current


def count_new_opportunities(
    spark: SparkSession,
    source: str,
    result: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Running count of distinct opportunities per creation day, written after each batch.

    Versions and repeats of an opportunity are dropped by keyed state before counting, so
    each opportunity counts once on its creation day however late it arrives. Each batch
    emits only the days whose count changed (update mode) and merges them into the result
    table; a day's count only grows, so the greatest count per day is the current one and
    a replayed batch changes nothing.
    """
    rows = _source(spark, source, LANDED_SCHEMAS["opportunities"], files_per_batch).select("opportunityid", "createdon")
    counts = (
        rows.dropDuplicates(["opportunityid"])
        .groupBy(F.to_date("createdon").alias("created_date"))
        .agg(F.count(F.lit(1)).alias("opportunities"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, result, ["created_date"], "opportunities")

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _run(spark, writer, available_now)


def read_opportunity_counts(spark: SparkSession, result: str) -> DataFrame:
    current = read_current(spark, result)
    if current is None:
        raise ValueError(f"no committed counts in {result}")
    return current
