"""Retail jobs over a folder holding ``retail_lines``.

Each function takes ``(spark, data_dir)`` plus optional parameters.  Jobs that
write tables or files put them under the shared folder (``spark.checkpoint.dir``)
unless a target is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import money_sum
from tablewright.plans import customer_sales, product_sales, retail, retail_market
from tablewright.session import output_path
from tablewright.sources.ingest import ingest_csv, load_export
from tablewright.sources.schemas import RETAIL_LINES
from tablewright.sources.sinks import export_report, write_snapshot
from tablewright.sources.tables import scan_table, table_path


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "retail_lines")


def load_retail_lines(
    spark: SparkSession, data_dir: str, target: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Ingest the raw invoice-line export into a typed table."""
    source = table_path(data_dir, "retail_lines", fmt)
    target = target or output_path(spark, "load_retail_lines", source)
    return load_export(spark, source, RETAIL_LINES, target, fmt)


def ingest_retail_csv(
    spark: SparkSession, source: str, target: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Ingest the comma-separated files in ``source`` into the typed table of invoice lines.

    Records that can't be read go to the ``quarantine`` table.
    """
    target = target or output_path(spark, "ingest_retail_csv", source)
    quarantine = quarantine or output_path(spark, "retail_csv_quarantine", source)
    return ingest_csv(spark, source, RETAIL_LINES, target, quarantine)


def prepare_retail_lines(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Add invoice date parts and continent to every line and store the prepared table."""
    source = table_path(data_dir, "retail_lines")
    target = target or output_path(spark, "prepare_retail_lines", source)
    return write_snapshot(retail.prepare_rows(_lines(spark, data_dir)), target, inputs=[source])


def earliest_invoices(spark: SparkSession, data_dir: str, k: int = 300) -> DataFrame:
    return retail.earliest_invoices(_lines(spark, data_dir), k)


def invoice_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.invoice_calendar(_lines(spark, data_dir))


def assign_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.assign_continent(_lines(spark, data_dir))


def product_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.product_descriptions(_lines(spark, data_dir))


def valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.valid_sales(_lines(spark, data_dir))


def monthly_revenue(
    spark: SparkSession, data_dir: str, year: int = retail.DEFAULT_YEAR, measure: str = "price"
) -> DataFrame:
    return retail.monthly_revenue(_lines(spark, data_dir), year, measure)


def monthly_sales_value(spark: SparkSession, data_dir: str, year: int = retail.DEFAULT_YEAR) -> DataFrame:
    return retail.monthly_sales_value(_lines(spark, data_dir), year)


def top_countries(
    spark: SparkSession, data_dir: str, k: int = 10, exclude: str = retail.HOME_MARKET, measure: str = "price"
) -> DataFrame:
    return retail.top_countries(_lines(spark, data_dir), k, exclude, measure)


def top_customers(
    spark: SparkSession, data_dir: str, k: int = 10, measure: str = "price"
) -> DataFrame:
    return retail.top_customers(_lines(spark, data_dir), k, measure)


def country_demand(
    spark: SparkSession, data_dir: str, exclude: str = retail.HOME_MARKET, measure: str = "price"
) -> DataFrame:
    return retail.country_demand(_lines(spark, data_dir), exclude, measure)


def continent_demand(
    spark: SparkSession, data_dir: str, exclude: str = retail.HOME_MARKET, measure: str = "price"
) -> DataFrame:
    return retail.continent_demand(_lines(spark, data_dir), exclude, measure)


def customer_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.customer_countries(_lines(spark, data_dir))


def country_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.country_month_revenue(_lines(spark, data_dir))


def invalid_lines_by_country(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Counts of discarded lines, after writing the lines themselves to a quarantine table."""
    source = table_path(data_dir, "retail_lines")
    quarantine = quarantine or output_path(spark, "retail_quarantine", source)
    stored = write_snapshot(retail.invalid_lines(_lines(spark, data_dir)), quarantine, inputs=[source])
    return stored.groupBy("Country", "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").alias("quantity"),
        money_sum("UnitPrice").alias("price_sum"),
    )


def daily_revenue_running(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.daily_revenue_running(_lines(spark, data_dir))


def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.approx_distinct_customers_by_country(_lines(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return retail.approx_top_products(_lines(spark, data_dir), k)


# Reports the charting export writes, by file name.
REPORTS = ["monthly_revenue", "top_countries", "top_customers", "country_demand"]


def retail_revenue_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the four charting reports as CSV folders; return one row per report.

    Each report is an aggregate of bounded size (months, countries, top-k),
    so it is written as a single CSV file a spreadsheet can open.  The result
    lists each report's folder and its row count, read back from the files.
    """
    source = table_path(data_dir, "retail_lines")
    out_dir = out_dir or output_path(spark, "retail_revenue_reports", source)
    lines = _lines(spark, data_dir)
    built = {
        "monthly_revenue": retail.monthly_revenue(lines),
        "top_countries": retail.top_countries(lines),
        "top_customers": retail.top_customers(lines),
        "country_demand": retail.country_demand(lines),
    }
    summaries = []
    for name in REPORTS:
        path = f"{out_dir}/{name}"
        export_report(built[name], path)
        written = spark.read.option("header", True).csv(path)
        summaries.append(
            written.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"
            )
        )
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


# Ingestion keeps every row and value: the typed table equals the raw one.
LOAD_RETAIL_LINES_SQL = "SELECT * FROM retail_lines"


def customer_recency_frequency_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.customer_recency_frequency_value(_lines(spark, data_dir))


def cancellation_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.cancellation_rate_by_country(_lines(spark, data_dir))


def repeat_customer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.repeat_customer_share(_lines(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_market.product_catalog(_lines(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail_market.customer_cohort_retention(_lines(spark, data_dir))


def sales_value_report(
    spark: SparkSession, data_dir: str, exclude: str = retail.HOME_MARKET, out_dir: str | None = None
) -> DataFrame:
    """Store the market report and export each of its three levels as CSV for charting.

    Customers may be many, so their export keeps several files.
    """
    source = table_path(data_dir, "retail_lines")
    out_dir = out_dir or output_path(spark, "sales_value_report", source, exclude)
    report = retail_market.sales_value_report(_lines(spark, data_dir), exclude)
    stored = write_snapshot(report, f"{out_dir}/report", inputs=[source])
    for level in ("country", "continent", "customer"):
        rows = stored.filter(F.col("level") == level).drop("level")
        export_report(rows, f"{out_dir}/{level}", single_file=level != "customer")
    return stored


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_sales.products_bought_together(_lines(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_sales.product_price_history(_lines(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_sales.revenue_forecast(_lines(spark, data_dir))


def match_returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_sales.match_returns_to_purchases(_lines(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str, neighbours: int = 20, k: int = 10) -> DataFrame:
    return customer_sales.recommend_products(_lines(spark, data_dir), neighbours, k)


def segment_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return customer_sales.segment_customers(_lines(spark, data_dir), k)
