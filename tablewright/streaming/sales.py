"""Property sales that keep arriving: streaming de-duplication and an
incrementally maintained cleaned table.

Both keep their output as per-batch slices plus a record of which keys each
batch rewrote (merge on read).  A batch only rewrites the groups or parcels it
touches, a replayed batch rewrites its own slice with the same rows, and the
current table is, per key, the slice of the last batch that touched it.
:func:`compact` writes the current rows as one plain snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.plans.housing import DEDUPE_SALES_SQL, SALE_KEYS, clean_rows
from tablewright.sources.schemas import PROPERTY_SALES
from tablewright.sources.sinks import write_snapshot
from tablewright.streaming.runner import (
    init_store,
    latest_slices,
    read_landing,
    read_store,
    run_until_caught_up,
    write_partition,
)

_KEPT = "__kept"
PARCEL_SCHEMA = T.StructType([T.StructField("ParcelID", T.StringType())])


def _kept_rows(df: DataFrame) -> DataFrame:
    """Expand the kept-row struct back into the sale's columns."""
    return df.select(*[F.col(f"{_KEPT}.{c}").alias(c) for c in PROPERTY_SALES.names])


def _smallest_id_per_sale(df: DataFrame) -> DataFrame:
    """Per group of identical sale records, the whole row with the smallest id."""
    others = [c for c in PROPERTY_SALES.names if c != "UniqueID"]
    return df.groupBy(*SALE_KEYS).agg(F.min(F.struct("UniqueID", *others)).alias(_KEPT))


def current_deduped_sales(spark: SparkSession, state: str) -> DataFrame:
    """The current de-duplicated sales kept by :func:`dedupe_sales_stream`.

    Each change slice holds groups whose kept row a batch replaced; the kept
    row only ever moves to a smaller id, so the current row of a group is the
    smallest-id row over its changes.
    """
    changes = read_store(spark, f"{state}/changes", PROPERTY_SALES).drop("batch_id")
    return _kept_rows(_smallest_id_per_sale(changes))


def dedupe_sales_stream(
    spark: SparkSession,
    landing: str,
    state: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the smallest-id record of each sale while sales land in any order.

    A streaming aggregation keyed by the five sale columns (NULL equal to
    NULL) holds each group's kept row in state; in update mode every batch
    emits only the groups it changed, and those rows are written as the
    batch's change slice.  A later-arriving smaller id replaces the kept row;
    nothing is dropped for being late.  Once the stream has caught up, the kept
    rows are written to the result table.
    """
    stream = read_landing(spark, landing, PROPERTY_SALES, pattern, files_per_batch)
    kept = _kept_rows(_smallest_id_per_sale(stream))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        write_partition(batch, f"{state}/changes", batch_id)

    init_store(spark, f"{state}/changes", PROPERTY_SALES)
    run_until_caught_up(kept.writeStream.outputMode("update").foreachBatch(write_changes), checkpoint)
    return write_snapshot(current_deduped_sales(spark, state), f"{state}/table")


def _clean_schema() -> T.StructType:
    dropped = {"PropertyAddress", "SaleDate", "OwnerAddress"}
    kept = [f for f in PROPERTY_SALES.fields if f.name not in dropped]
    added = [T.StructField("Sale_Date", T.DateType())] + [
        T.StructField(name, T.StringType())
        for name in (
            "Prop_Split_Address",
            "Prop_Split_City",
            "Owner_Split_Address",
            "Owner_Split_City",
            "Owner_Split_State",
        )
    ]
    return T.StructType(kept + added)


# Columns of the cleaned sales table.
CLEAN_SCHEMA = _clean_schema()


def _merge_sales_batch(state: str):
    raw_dir, clean_dir, touched_dir = f"{state}/raw", f"{state}/clean", f"{state}/touched"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            stored = read_store(spark, raw_dir, PROPERTY_SALES)
            known = stored.filter(F.col("batch_id") < batch_id).select("UniqueID")
            fresh = batch.join(known, "UniqueID", "left_anti")
            write_partition(fresh.select(*PROPERTY_SALES.names), raw_dir, batch_id)
            parcels = batch.select("ParcelID").distinct()
            raw = read_store(spark, raw_dir, PROPERTY_SALES).filter(F.col("batch_id") <= batch_id).drop("batch_id")
            cond = raw["ParcelID"].eqNullSafe(parcels["ParcelID"])
            affected = raw.join(parcels, cond, "left_semi")
            write_partition(clean_rows(affected), clean_dir, batch_id)
            write_partition(parcels, touched_dir, batch_id)
        finally:
            batch.unpersist()

    return merge


def current_clean_sales(spark: SparkSession, state: str) -> DataFrame:
    """The current cleaned sales kept by :func:`incremental_clean_stream`."""
    changes = read_store(spark, f"{state}/clean", CLEAN_SCHEMA)
    touched = read_store(spark, f"{state}/touched", PARCEL_SCHEMA)
    return latest_slices(changes, touched, "ParcelID")


def incremental_clean_stream(
    spark: SparkSession,
    landing: str,
    state: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge newly landed raw sales into the cleaned table.

    Every cleaning step is local to a parcel: the address fill reads only the
    parcel's own sales and duplicate groups include the parcel.  Each batch
    therefore appends its new raw rows (ids already stored are skipped, so a
    repeated batch adds nothing), re-cleans only the parcels it touched from
    their full raw history and stores them as the batch's slice.  After every
    batch the current table equals a full clean of all sales received, however
    the sales were split into batches.
    """
    stream = read_landing(spark, landing, PROPERTY_SALES, pattern, files_per_batch)
    for folder, schema in (("raw", PROPERTY_SALES), ("clean", CLEAN_SCHEMA), ("touched", PARCEL_SCHEMA)):
        init_store(spark, f"{state}/{folder}", schema)
    run_until_caught_up(stream.writeStream.foreachBatch(_merge_sales_batch(state)), checkpoint)
    return current_clean_sales(spark, state)


def compact(current: DataFrame, target: str) -> DataFrame:
    """Write the current rows of a merge-on-read table as one plain snapshot."""
    return write_snapshot(current, target)


# Once every file has landed, the kept rows equal the batch de-duplication.
STREAM_DEDUPE_SALES_SQL = DEDUPE_SALES_SQL
