"""Reading the raw tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives below ``data_dir`` (one file or folder per table)."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def scan_table(spark: SparkSession, data_dir: str, name: str, extras: bool = False) -> DataFrame:
    """Read a whole raw table with its declared schema.

    Reading with the declared schema skips footer inference, fixes column
    order and types, and lets Catalyst prune columns and push filters into the
    parquet reader for every job built on top.  ``extras`` also keeps columns
    that the schema doesn't declare, in the table's own order.
    """
    path, schema = table_path(data_dir, name), SCHEMAS[name]
    if extras:
        declared = {f.name: f for f in schema.fields}
        stored = spark.read.parquet(path).schema
        schema = T.StructType([declared.get(f.name, f) for f in stored.fields])
    return spark.read.schema(schema).parquet(path)
