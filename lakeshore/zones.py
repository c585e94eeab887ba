"""Where jobs write: lake zones and per-run working folders.

A job never invents a machine-local folder on a cluster. The shared root comes from the
session: ``spark.lakeshore.lake.root`` when set, otherwise the cluster's checkpoint folder
(``spark.checkpoint.dir``). Only a local-mode session without either gets a fresh
temporary root, which is then also registered as its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.lakeshore.lake.root"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, CHECKPOINT_CONF)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by the cluster before running lake jobs"
        )
    folder = tempfile.mkdtemp(prefix="lakeshore-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake zones."""
    root = _conf(spark, LAKE_ROOT_CONF)
    if root:
        return root
    return os.path.join(checkpoint_root(spark), "lake")


def zone_path(spark: SparkSession, zone: str, table: str) -> str:
    """Folder of ``table`` inside ``zone`` (landing, process, ...)."""
    return os.path.join(lake_root(spark), zone, table)


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path, for libraries that only open local files."""
    return path[len("file:"):] if path.startswith("file:") else path


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else ever writes there."""
    return os.path.join(checkpoint_root(spark), "runs", job, uuid.uuid4().hex)
