"""File-system calls through Hadoop's FileSystem API, so they work on any cluster storage.

Only folders that a job created itself in the same run are ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible entries directly inside ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    names = (str(s.getPath().getName()) for s in fs.listStatus(p))
    return sorted(name for name in names if not name.startswith("."))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, replacing an older one in a single step.

    The text goes to a hidden file first, which is then renamed, so a crash leaves either
    the old marker or the new one and never an empty one.
    """
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm.org.apache.hadoop.fs
    hidden = jvm.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}")
    out = fs.create(hidden, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    how = spark.sparkContext._gateway.new_array(jvm.Options.Rename, 1)
    how[0] = jvm.Options.Rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.FileContext.getFileContext(fs.getUri(), conf).rename(fs.makeQualified(hidden), fs.makeQualified(p), how)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, ``None`` if there is none; an empty marker is an error."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        text = str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    if not text:
        raise ValueError(f"the marker {path} is empty: restore it before going on, as it names committed data")
    return text


def put_in_place(spark: SparkSession, finished: str, target: str) -> str | None:
    """Move a folder that this run wrote to ``target``; returns where an older one there went.

    The older folder is moved aside to ``_previous`` beside it, never removed, and moved back
    if the new one cannot take its place.
    """
    fs, new = _fs_and_path(spark, finished)
    _, place = _fs_and_path(spark, target)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    aside = None
    fs.mkdirs(place.getParent())
    if fs.exists(place):
        aside = path(path(place.getParent(), "_previous"), f"{place.getName()}-{uuid.uuid4().hex}")
        fs.mkdirs(aside.getParent())
        if not fs.rename(place, aside):
            raise OSError(f"{target} could not be moved aside")
    if not fs.rename(new, place):
        if aside:
            fs.rename(aside, place)
        raise OSError(f"{finished} could not be moved to {target}")
    return str(aside.toString()) if aside else None


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (staging data, scratch output)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
