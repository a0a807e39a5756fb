"""Customer visits kept current while invoice lines land in any order.

A visit is a run of purchases with less than a gap between neighbours. The store holds
one row per visit and invoice. A micro-batch reduces its lines to one row per customer,
time slot and invoice, and then walks through the spans of time of each customer it
touches: those of the new lines and of the visits stored so far. Visits that new lines
extend or connect are written anew and marked as replaced where they lay; all others stay
untouched, so what a batch writes grows with the visits it changes. Slots are as long as
the gap, hence a customer has a bounded number of spans a day however much they buy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.numbers import money
from tablewright.operators.relational import add_columns
from tablewright.plans.retail import revenue, valid_sales
from tablewright.session import cut_lineage
from tablewright.sources.schemas import RETAIL_LINES
from tablewright.sources.sinks import write_snapshot
from tablewright.streaming.runner import (
    init_store,
    read_landing,
    read_store,
    run_until_caught_up,
    write_partition,
)

VISIT = [T.StructField("CustomerID", T.LongType()), T.StructField("visit_start", T.TimestampNTZType())]
VISIT_SCHEMA = T.StructType(
    [
        *VISIT,
        T.StructField("visit_end", T.TimestampNTZType()),
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("value", T.DecimalType(38, 6)),
    ]
)
REPLACED_SCHEMA = T.StructType(VISIT)


def purchases(lines: DataFrame, gap_minutes: int) -> DataFrame:
    """Valid lines of known customers, one row per customer, time slot and invoice."""
    slot = F.window("InvoiceDate", f"{gap_minutes} minutes")
    return (
        valid_sales(lines)
        .filter("CustomerID > 0")
        .groupBy("CustomerID", slot.alias("slot"), "InvoiceNo")
        .agg(
            F.min("InvoiceDate").alias("first"),
            F.max("InvoiceDate").alias("last"),
            F.count("*").alias("lines"),
            F.sum(money(revenue("value"))).cast("decimal(38,6)").alias("value"),
        )
        .withColumn("slot", F.col("slot.start"))
    )


def join_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """``spans`` (CustomerID, first, last) with the start and end of the visit each falls into."""
    in_time = Window.partitionBy("CustomerID").orderBy("first", "last")
    before = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") - before >= F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_time))
    visit = Window.partitionBy("CustomerID", "visit")
    return numbered.withColumns(
        {"visit_start": F.min("first").over(visit), "visit_end": F.max("last").over(visit)}
    ).drop("begins")


def stored_visits(spark: SparkSession, state: str, before: int | None = None) -> DataFrame:
    """The rows of all visits that no later batch replaced, as of batch ``before`` if given."""
    visits = read_store(spark, f"{state}/visits", VISIT_SCHEMA)
    replaced = read_store(spark, f"{state}/replaced", REPLACED_SCHEMA)
    if before is not None:
        visits, replaced = visits.filter(F.col("batch_id") < before), replaced.filter(F.col("batch_id") < before)
    later = replaced.groupBy("CustomerID", "visit_start").agg(F.max("batch_id").alias("replaced_by"))
    kept = visits.join(later, ["CustomerID", "visit_start"], "left")
    return kept.filter("replaced_by IS NULL OR replaced_by <= batch_id").select(*VISIT_SCHEMA.names)


def merge_lines(state: str, gap_minutes: int):
    """The step that adds a micro-batch of lines to the stored visits."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = cut_lineage(purchases(batch, gap_minutes))
        stored = stored_visits(batch.sparkSession, state, before=batch_id)
        touched = stored.join(new.select("CustomerID").distinct(), "CustomerID", "left_semi")
        old_spans = touched.select(
            "CustomerID", F.col("visit_start").alias("first"), F.col("visit_end").alias("last")
        ).distinct()
        new_spans = new.groupBy("CustomerID", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        spans = add_columns(old_spans, {"slot": "timestamp_ntz"}).unionByName(new_spans)
        has_new = F.count("slot").over(Window.partitionBy("CustomerID", "visit")) > 0
        changed = join_spans(spans, gap_minutes).withColumn("changed", has_new).filter("changed")
        changed = cut_lineage(changed.select("CustomerID", "slot", "first", "visit_start", "visit_end"))

        replaced = changed.filter("slot IS NULL").select(
            "CustomerID", F.col("first").alias("old_start"), "visit_start", "visit_end"
        )
        moved = touched.withColumnRenamed("visit_start", "old_start").drop("visit_end").join(
            replaced, ["CustomerID", "old_start"]
        )
        added = new.join(changed.drop("first"), ["CustomerID", "slot"])
        columns = ["CustomerID", "visit_start", "visit_end", "InvoiceNo"]
        visits = (
            moved.select(*columns, "lines", "value")
            .unionByName(added.select(*columns, "lines", "value"))
            .groupBy(*columns)
            .agg(F.sum("lines").alias("lines"), F.sum("value").cast("decimal(38,6)").alias("value"))
        )
        write_partition(visits, f"{state}/visits", batch_id)
        write_partition(
            replaced.select("CustomerID", F.col("old_start").alias("visit_start")), f"{state}/replaced", batch_id
        )

    return merge


def customer_visits(visits: DataFrame) -> DataFrame:
    """One row per visit from its rows per invoice."""
    return visits.groupBy("CustomerID", "visit_start", "visit_end").agg(
        F.count("*").alias("invoices"),
        F.sum("lines").alias("lines"),
        F.sum("value").cast("double").alias("Sales_value"),
    )


def customer_visits_stream(
    spark: SparkSession,
    landing: str,
    state: str,
    checkpoint: str,
    gap_minutes: int = 30,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Visits of all customers, merged as lines land; returns the table written after catching up.

    No line is dropped for being late: it may extend a visit or join two into one. A
    repeated micro-batch replaces its own rows, so a restart neither loses nor repeats lines.
    """
    lines = read_landing(spark, landing, RETAIL_LINES, pattern, files_per_batch)
    init_store(spark, f"{state}/visits", VISIT_SCHEMA)
    init_store(spark, f"{state}/replaced", REPLACED_SCHEMA)
    run_until_caught_up(lines.writeStream.foreachBatch(merge_lines(state, gap_minutes)), checkpoint)
    return write_snapshot(customer_visits(stored_visits(spark, state)), f"{state}/table")


# Once every line has landed, the table holds the visits that one pass over all lines finds.
STREAM_CUSTOMER_VISITS_SQL = """
WITH sold AS (SELECT *, coalesce(InvoiceDate - lag(InvoiceDate) OVER (PARTITION BY CustomerID ORDER BY InvoiceDate)
                                 >= INTERVAL 30 MINUTE, true) AS begins
              FROM retail_lines WHERE Quantity > 0 AND UnitPrice >= 0 AND CustomerID > 0),
     numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY CustomerID ORDER BY InvoiceDate) AS visit
                  FROM sold)
SELECT CustomerID, min(InvoiceDate) AS visit_start, max(InvoiceDate) AS visit_end,
       count(DISTINCT InvoiceNo) AS invoices, count(*) AS lines,
       CAST(sum(CAST(Quantity * UnitPrice AS DECIMAL(28,6))) AS DOUBLE) AS Sales_value
FROM numbered GROUP BY CustomerID, visit
"""
