"""Writing results: snapshots, report exports, staged tables and published views."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm(path: str) -> str:
    return path.rstrip("/") if "://" in path else os.path.abspath(path)


def write_snapshot(df: DataFrame, target: str, inputs: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` as a new parquet snapshot at ``target`` and read it back.

    Updates, deletes and dropped columns become durable this way instead of
    by changing a table in place.  ``target`` must not be, or lie inside, one
    of the ``inputs`` the result was computed from; a rerun replaces the
    snapshot.  Reading it back cuts the lineage for later steps.
    """
    t = _norm(target)
    for source in inputs:
        s = _norm(source)
        if t == s or t.startswith(s + "/") or s.startswith(t + "/"):
            raise ValueError(f"refusing to write {target!r} over its input {source!r}")
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def export_report(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a small report as CSV with a header, for charting tools.

    ``single_file`` collapses the (already aggregated) report to one partition
    so a spreadsheet can open it; use it only on reports of bounded size.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def stage_table(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    """Declare and fill a named staging table; columns bind by position.

    Each column takes the declared name and type (numbers cast to a fixed
    point type are rounded half away from zero).  The staged rows are
    registered under ``name`` and returned as ``spark.table(name)``.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{name}: {len(df.columns)} columns for {len(schema.fields)} declared")
    renamed = df.toDF(*schema.names)
    staged = renamed.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    staged.createOrReplaceTempView(name)
    return spark.table(name)


def publish_view(df: DataFrame, name: str, global_scope: bool = False) -> str:
    """Publish a query under ``name``; it is re-evaluated on every read.

    Session views are visible to the publishing session; global ones to every
    session of the application under ``global_temp.<name>``.
    """
    if global_scope:
        df.createOrReplaceGlobalTempView(name)
        return f"global_temp.{name}"
    df.createOrReplaceTempView(name)
    return name
