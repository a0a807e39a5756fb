"""Typed ingestion of raw exports: declared schema, trimmed headers, one write.

Spreadsheet-style exports carry padded header names and store counts as text.
Ingestion reads them against a declared schema, trims header names (two names
that collide after trimming are an error), puts the declared columns first in
declared order with their declared types, passes unknown extra columns
through after them, and writes the typed table, replacing an earlier copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.numbers import strict_cast
from tablewright.sources.sinks import write_snapshot


class HeaderCollision(ValueError):
    """Two input columns have the same name once spaces are trimmed."""


def trim_headers(df: DataFrame) -> DataFrame:
    """Rename columns to their names without leading or trailing spaces."""
    trimmed = [c.strip() for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, trimmed):
        if name in seen:
            raise HeaderCollision(f"columns {seen[name]!r} and {raw!r} both become {name!r}")
        seen[name] = raw
    return df.toDF(*trimmed)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Declared columns first, in order and cast to their types; extras after.

    A declared column missing from the input is an error.  Values of the
    right type pass unchanged; text read from a delimited export is cast
    strictly, so a value that does not fit fails the load whatever the ANSI
    setting.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    types = dict(df.dtypes)
    declared = []
    for f in schema.fields:
        col = F.col(f"`{f.name}`")
        same = types[f.name] == f.dataType.simpleString()
        declared.append(col if same else strict_cast(col, f.dataType, f.name).alias(f.name))
    names = {f.name for f in schema.fields}
    extras = [F.col(f"`{c}`") for c in df.columns if c not in names]
    return df.select(*declared, *extras)


def read_export(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a raw export and give it the declared schema and trimmed headers.

    ``fmt`` is ``'parquet'`` or ``'csv'`` (with a header row).  CSV columns are
    read as text and cast to the declared types.  Parquet columns are read with
    the declared types under the file's own names; only undeclared columns keep
    the types they are stored with.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    elif fmt == "parquet":
        stored = spark.read.parquet(path).schema
        declared = {f.name: f.dataType for f in schema.fields}
        raw = spark.read.schema(
            T.StructType([T.StructField(f.name, declared.get(f.name.strip(), f.dataType)) for f in stored])
        ).parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(trim_headers(raw), schema)


def load_export(
    spark: SparkSession, path: str, schema: T.StructType, target: str, fmt: str = "parquet"
) -> DataFrame:
    """Ingest an export into a typed table at ``target`` and return the table.

    A rerun overwrites ``target`` with the same rows.
    """
    return write_snapshot(read_export(spark, path, schema, fmt), target, inputs=[path])


# Column that holds the raw text of a record that doesn't fit the schema.
RAW_RECORD = "raw_record"
SOURCE_FILE = "__source_file"


def ingest_csv(
    spark: SparkSession, path: str, schema: T.StructType, target: str, quarantine: str
) -> DataFrame:
    """Ingest comma-separated files into a typed table at ``target`` and return the table.

    Every file has the same header line, whose names may be padded.  Text may be
    quoted, with quotes inside doubled, and may hold line breaks; a quoted empty
    text stays empty, nothing between two commas is NULL.  Records that don't fit
    the schema go to ``quarantine``, with their raw text in ``raw_record`` beside the
    values that could be read.  A rerun replaces both tables.  As a record may span
    lines, a file is read by one task; give large exports as many files.
    """
    reader = spark.read.options(header=True, multiLine=True, lineSep="\n", escape='"', nullValue="\u0001")
    header = trim_headers(reader.csv(path)).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    fields = [schema[c] if c in schema.names else T.StructField(c, T.StringType()) for c in header]
    typed = T.StructType([*fields, T.StructField(RAW_RECORD, T.StringType())])
    # The declared names stand for the padded ones, so values go by their place in the header.
    records = reader.schema(typed).options(mode="PERMISSIVE", columnNameOfCorruptRecord=RAW_RECORD).csv(path)
    unread, file = F.col(RAW_RECORD).isNotNull(), records.metadataColumn("_metadata")["file_path"]
    # Text is slow to parse, so only files with unreadable records are parsed again to set these aside.
    seen = Observation()
    watched = records.withColumn(SOURCE_FILE, F.when(unread, file))
    watched = watched.observe(seen, F.collect_set(SOURCE_FILE).alias("files"))
    good = watched.filter(~unread).drop(RAW_RECORD, SOURCE_FILE)
    table = write_snapshot(conform(good, schema), target, inputs=[path])
    files = seen.get["files"]
    unreadable = records.filter(file.isin(files) & unread) if files else records.limit(0)
    write_snapshot(unreadable, quarantine, inputs=[path])
    return table
