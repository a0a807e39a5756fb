"""Streaming ingestion of the epidemic panels.

* :func:`dedupe_panel_stream` keeps one row per location-day while panel
  exports land, dropping repeated exports whatever their delay.
* :func:`running_vaccinations_stream` keeps cumulative doses per country
  current while both panels land, revising later days when a late row arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.plans import epidemic
from tablewright.sources.schemas import DEATH_PANEL, VACCINATION_PANEL
from tablewright.sources.sinks import write_snapshot
from tablewright.streaming.runner import (
    init_store,
    read_landing,
    read_store,
    run_until_caught_up,
    write_partition,
)


def dedupe_panel_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new location-day of the landing death-panel files to ``table`` once.

    Streaming de-duplication on (location, date) without a watermark: the
    state remembers every key seen, so a repeat is dropped however late it
    comes, and the parquet sink commits each micro-batch exactly once.  The
    library's session keeps such state on disk, in RocksDB.
    """
    stream = read_landing(spark, landing, DEATH_PANEL, pattern, files_per_batch)
    writer = stream.dropDuplicates(["location", "date"]).writeStream.format("parquet").option("path", table)
    run_until_caught_up(writer.outputMode("append"), checkpoint)
    return spark.read.parquet(table)


# Both panels' rows, tagged with their panel, as kept in the raw store.
TAGGED_SCHEMA = T.StructType(
    [
        T.StructField("panel", T.StringType()),
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("new_vaccinations", T.StringType()),
    ]
)


def _tag_deaths(df: DataFrame) -> DataFrame:
    return df.select(
        F.lit("death").alias("panel"),
        "iso_code",
        "continent",
        "location",
        "date",
        "population",
        F.lit(None).cast("string").alias("new_vaccinations"),
    )


def _tag_vaccinations(df: DataFrame) -> DataFrame:
    return df.select(
        F.lit("vaccination").alias("panel"),
        "iso_code",
        "continent",
        "location",
        "date",
        F.lit(None).cast("double").alias("population"),
        "new_vaccinations",
    )


def running_vaccinations_rows(raw: DataFrame) -> DataFrame:
    """Cumulative doses per joined row, from tagged raw panel rows."""
    deaths = raw.filter(F.col("panel") == "death").select(
        "iso_code", "continent", "location", "date", "population", "new_vaccinations"
    )
    vaccinations = raw.filter(F.col("panel") == "vaccination").select("location", "date", "new_vaccinations")
    return epidemic.running_vaccinations(deaths.drop("new_vaccinations"), vaccinations, ordered=False)


def current_running_vaccinations(spark: SparkSession, state: str) -> DataFrame:
    """Cumulative doses over all rows that :func:`running_vaccinations_stream` has stored."""
    return running_vaccinations_rows(read_store(spark, f"{state}/raw", TAGGED_SCHEMA))


def running_vaccinations_stream(
    spark: SparkSession,
    death_landing: str,
    vaccination_landing: str,
    state: str,
    checkpoint: str,
    death_pattern: str = "*.parquet",
    vaccination_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep cumulative doses per country current while both panels land.

    Both landing streams are tagged and unioned into one query.  Each micro-batch
    only appends its rows to the store (one partition per batch, rewritten
    identically on replay).  Once the stream has caught up, the totals are computed
    from the store and written to the result table, one write however many batches
    there were.  A late row therefore revises every later day of its location, and
    the table equals the batch running-vaccinations result over the rows received.
    """
    deaths = _tag_deaths(read_landing(spark, death_landing, DEATH_PANEL, death_pattern, files_per_batch))
    vaccs = _tag_vaccinations(
        read_landing(spark, vaccination_landing, VACCINATION_PANEL, vaccination_pattern, files_per_batch)
    )
    tagged = deaths.unionByName(vaccs)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_partition(batch, f"{state}/raw", batch_id)

    init_store(spark, f"{state}/raw", TAGGED_SCHEMA)
    run_until_caught_up(tagged.writeStream.foreachBatch(store), checkpoint)
    return write_snapshot(current_running_vaccinations(spark, state), f"{state}/table")


# Once every file has landed, the de-duplicated table holds each distinct row once.
STREAM_PANEL_DEDUPE_SQL = "SELECT DISTINCT * FROM death_panel"
# Once every file has landed, the stored totals equal the batch running totals.
STREAM_RUNNING_VACCINATIONS_SQL = (
    "SELECT continent, location, date, population, new_vaccinations, RollingPeopleVaccinated "
    f"FROM ({epidemic._ROLLING_SQL})"
)
