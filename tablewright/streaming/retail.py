"""Retail reports kept current while invoice lines land.

Both are streaming aggregations without a watermark, so late invoices are
never dropped: their lines update the month or country they belong to.  The
state is one row per month or per country; each micro-batch replaces the
stored result with the complete, current aggregate, which is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import in_year
from tablewright.functions.numbers import money
from tablewright.plans.retail import (
    COUNTRY_DEMAND_SQL,
    DEFAULT_YEAR,
    HOME_MARKET,
    MONTHLY_REVENUE_SQL,
    is_valid,
)
from tablewright.sources.schemas import RETAIL_LINES
from tablewright.streaming.runner import read_landing, run_until_caught_up


def _replace_table(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    return write


def monthly_revenue_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    year: int = DEFAULT_YEAR,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monthly revenue of ``year`` kept current as lines land; returns the stored table."""
    lines = read_landing(spark, landing, RETAIL_LINES, pattern, files_per_batch)
    months = (
        lines.filter(is_valid() & in_year("InvoiceDate", year))
        .groupBy(F.month("InvoiceDate").cast("int").alias("Invoice_month"))
        .agg(F.sum(money("UnitPrice")).cast("double").alias("Revenue"))
    )
    run_until_caught_up(months.writeStream.outputMode("complete").foreachBatch(_replace_table(table)), checkpoint)
    return spark.read.parquet(table)


def country_demand_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    exclude: str = HOME_MARKET,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Quantity and revenue per country outside ``exclude`` kept current as lines land."""
    lines = read_landing(spark, landing, RETAIL_LINES, pattern, files_per_batch)
    countries = (
        lines.filter(is_valid() & (F.col("Country") != F.lit(exclude)))
        .groupBy("Country")
        .agg(
            F.sum(money("UnitPrice")).cast("double").alias("Revenue_per_country"),
            F.sum("Quantity").alias("Total_Quantity_per_Country"),
        )
    )
    run_until_caught_up(countries.writeStream.outputMode("complete").foreachBatch(_replace_table(table)), checkpoint)
    return spark.read.parquet(table)


# Once every line has landed, the stored reports equal the batch reports.
STREAM_MONTHLY_REVENUE_SQL = MONTHLY_REVENUE_SQL
STREAM_COUNTRY_DEMAND_SQL = (
    f"SELECT Country, Revenue_per_country, Total_Quantity_per_Country FROM ({COUNTRY_DEMAND_SQL})"
)
