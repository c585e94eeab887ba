"""CSV dialects of the lake and of the exports it receives, as Spark CSV options.

=============  =========  =======================  ===========  ============  =========
dialect        separator  quote                    record end   encoding      container
=============  =========  =======================  ===========  ============  =========
``lake``       ``;``      ``|``, doubled inside    LF           UTF-8         gzip
``lake_lfcr``  ``;``      ``|``, doubled inside    LF then CR   UTF-8         gzip
``plain``      ``;``      ``"``, doubled inside    LF           UTF-8         gzip/none
``marketing``  ``;``      ``"``, doubled inside    LF           Windows-1252  none/ZIP
=============  =========  =======================  ===========  ============  =========

Files are read with ``multiLine`` so quoted values may hold newlines, and written without
trimming white space and with microsecond timestamps, so text and times round-trip
exactly. An empty field reads as null; empty and null text therefore look alike in CSV.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

_COMMON = {
    "sep": ";",
    "header": "true",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}

DIALECTS: dict[str, dict[str, str]] = {
    "lake": {**_COMMON, "quote": "|", "escape": "|", "encoding": "UTF-8"},
    "lake_lfcr": {**_COMMON, "quote": "|", "escape": "|", "encoding": "UTF-8"},
    "plain": {**_COMMON, "quote": '"', "escape": '"', "encoding": "UTF-8"},
    "marketing": {**_COMMON, "quote": '"', "escape": '"', "encoding": "windows-1252"},
}

_READ_ONLY = {"lake_lfcr": {"lineSep": "\n\r"}}

_WRITE_EXTRA = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "lineSep": "\n",
}

LEGACY_CHARSETS_CONF = "spark.sql.legacy.javaCharsets"
_STANDARD_CHARSETS = {"UTF-8", "US-ASCII", "ISO-8859-1", "UTF-16", "UTF-16BE", "UTF-16LE", "UTF-32"}


def read_options(dialect: str) -> dict[str, str]:
    opts = dict(DIALECTS[dialect])
    opts.update(_READ_ONLY.get(dialect, {}))
    opts["multiLine"] = "true"
    opts["mode"] = "PERMISSIVE"
    return opts


def write_options(dialect: str, compression: str | None = "gzip") -> dict[str, str]:
    opts = dict(DIALECTS[dialect])
    opts.update(_WRITE_EXTRA)
    if compression:
        opts["compression"] = compression
    return opts


def _allow_charset(spark: SparkSession, encoding: str) -> None:
    # Spark 4 accepts only a few standard charsets unless the legacy flag is on; the flag is
    # checked when the scan runs, so it stays on for the session.
    if encoding.upper() not in _STANDARD_CHARSETS:
        spark.conf.set(LEGACY_CHARSETS_CONF, "true")


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    dialect: str,
    schema: T.StructType | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read CSV files of one dialect, with an explicit schema when given.

    Without a schema every column is text. ``columns`` keeps only some columns; Spark then
    parses only those fields.
    """
    opts = read_options(dialect)
    _allow_charset(spark, opts["encoding"])
    reader = spark.read.options(**opts)
    paths = path if isinstance(path, str) else list(path)
    if dialect == "lake_lfcr" and schema is not None:
        df = _read_lfcr(reader, paths, schema)
    else:
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.csv(paths)
    if columns is not None:
        df = df.select(*columns)
    return df


def _read_lfcr(reader, paths, schema: T.StructType) -> DataFrame:
    # With a two-character record end, Spark's parser leaves the CR of "LF CR" at the start
    # of a record that follows a quoted last field. Lake files lead with a key column, whose
    # values never begin with a CR, so the stray CR is removed from the first field before
    # the declared types are applied.
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = reader.schema(text).csv(paths)
    first = schema.fields[0].name
    fixed = raw.withColumn(first, F.regexp_replace(F.col(first), "^\r", ""))
    return fixed.select(
        *[
            F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_typed_csv(
    spark: SparkSession,
    path: str,
    dialect: str,
    header_columns: Sequence[str],
    declared: dict[str, str],
) -> DataFrame:
    """Read CSV with some column types declared and the rest as text.

    All fields are read as text first and the declared ones converted with ``try_cast``,
    so a value that does not parse gives a null cell, never a failed read or a lost row.
    """
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in header_columns])
    df = read_csv(spark, path, dialect, schema=text_schema)
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in declared.items()})


def write_csv(
    df: DataFrame,
    path: str,
    dialect: str = "lake",
    mode: str = "overwrite",
    compression: str | None = "gzip",
    keys: Sequence[str] = (),
    max_records_per_file: int | None = None,
) -> None:
    """Write ``df`` as CSV of one dialect with a header, key columns first.

    ``mode='append'`` adds part files next to the existing ones; every part file carries
    its own header, which readers skip per file.
    """
    out = df.select(*keys, *[c for c in df.columns if c not in keys]) if keys else df
    _allow_charset(df.sparkSession, DIALECTS[dialect]["encoding"])
    writer = out.write.mode(mode).options(**write_options(dialect, compression))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.csv(path)
