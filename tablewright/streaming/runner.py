"""Shared plumbing for the streaming jobs.

Streams read parquet files as they land in a folder.  Jobs run with the
``availableNow`` trigger (process everything present, in bounded micro-batches,
then stop) so a scheduler can run them like batch jobs; the same query with a
processing-time trigger runs continuously.  Every query keeps its progress in
a checkpoint folder, so a restarted job resumes after the last committed
micro-batch and neither loses nor repeats input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of the parquet files landing in ``folder`` whose names match ``pattern``.

    Files are also picked up in sub-folders, and however much older than the
    newest file they are, so late ones still count.  ``files_per_batch`` bounds the
    size of each micro-batch.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start ``writer`` with the available-now trigger and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def write_partition(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id=<id>`` of ``folder``, replacing only that partition.

    Replaying a micro-batch rewrites the same partition with the same rows,
    which makes the write idempotent.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(folder)
    )


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def init_store(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    """Create a per-batch store if it does not exist yet (appending no rows)."""
    empty = spark.createDataFrame([], _with_batch(schema))
    empty.write.mode("append").partitionBy("batch_id").parquet(folder)


def read_store(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All slices of a per-batch store, with their ``batch_id``."""
    return spark.read.schema(_with_batch(schema)).parquet(folder)


def latest_slices(changes: DataFrame, touched: DataFrame, key: str) -> DataFrame:
    """Current rows of a table stored as per-batch slices keyed by ``key``.

    ``touched`` lists, per batch, every key whose slice that batch rewrote;
    the current rows of a key are those of the last batch that touched it.
    NULL is a key like any other.
    """
    latest = touched.groupBy(key).agg(F.max("batch_id").alias("__latest"))
    cond = changes[key].eqNullSafe(latest[key]) & (changes["batch_id"] == latest["__latest"])
    return changes.join(latest, cond, "left_semi").drop("batch_id")
