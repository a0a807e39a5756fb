"""Property-sale jobs over a folder holding ``property_sales``.

Each function takes ``(spark, data_dir)`` plus optional parameters.  Jobs that
produce a table write it under the shared folder (``spark.checkpoint.dir``)
unless a ``target`` is given, and return the written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import housing, price_estimates, property_market
from tablewright.session import cut_lineage, output_path
from tablewright.sources.ingest import load_export
from tablewright.sources.schemas import PROPERTY_SALES
from tablewright.sources.sinks import write_snapshot
from tablewright.sources.tables import scan_table, table_path


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "property_sales")


def clean_housing(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run the whole cleaning and write the cleaned sales as a new snapshot."""
    source = table_path(data_dir, "property_sales")
    target = target or output_path(spark, "clean_housing", source)
    return write_snapshot(housing.clean_rows(_sales(spark, data_dir)), target, inputs=[source])


def load_property_sales(
    spark: SparkSession, data_dir: str, target: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Ingest the raw sales export into a typed table."""
    source = table_path(data_dir, "property_sales", fmt)
    target = target or output_path(spark, "load_property_sales", source)
    return load_export(spark, source, PROPERTY_SALES, target, fmt)


def standardize_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = scan_table(spark, data_dir, "property_sales", extras=True)
    return housing.standardize_sale_date(sales)


def missing_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.missing_addresses(_sales(spark, data_dir))


def address_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.address_candidates(_sales(spark, data_dir))


def fill_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.fill_addresses(_sales(spark, data_dir))


def split_property_address(spark: SparkSession, data_dir: str, trim: bool = False) -> DataFrame:
    return housing.split_property_address(_sales(spark, data_dir), trim)


def split_owner_address(spark: SparkSession, data_dir: str, trim: bool = False) -> DataFrame:
    return housing.split_owner_address(_sales(spark, data_dir), trim)


def owner_address_parts(spark: SparkSession, data_dir: str, trim: bool = False) -> DataFrame:
    return housing.owner_address_parts(_sales(spark, data_dir), trim)


def vacancy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.vacancy_counts(_sales(spark, data_dir))


def normalize_vacancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.normalize_vacancy(_sales(spark, data_dir))


def dedupe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.dedupe_sales(_sales(spark, data_dir))


def duplicate_sale_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.duplicate_sale_flags(_sales(spark, data_dir))


def unfilled_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.unfilled_addresses(_sales(spark, data_dir))


def owner_split_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.owner_split_disagreements(_sales(spark, data_dir))


def parcel_sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.parcel_sale_history(_sales(spark, data_dir))


def sales_by_city_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries over the cleaned sales (cleaned in the same plan, not re-read)."""
    return housing.sales_by_city_year(housing.clean_rows(_sales(spark, data_dir)))


def approx_price_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.approx_price_quantiles_by_city(housing.clean_rows(_sales(spark, data_dir)))


# Ingestion keeps every row and value: the typed table equals the raw one.
LOAD_PROPERTY_SALES_SQL = "SELECT * FROM property_sales"


def parcel_resale_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.parcel_resale_gain(_sales(spark, data_dir))


def land_use_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return housing.land_use_price_summary(housing.clean_rows(_sales(spark, data_dir)))


def link_property_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return property_market.link_property_records(_sales(spark, data_dir))


def repeat_sales_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return property_market.repeat_sales_price_index(_sales(spark, data_dir))


def assessment_ratio_study(spark: SparkSession, data_dir: str) -> DataFrame:
    return property_market.assessment_ratio_study(housing.clean_rows(_sales(spark, data_dir)))


def suggest_address_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return property_market.suggest_address_corrections(_sales(spark, data_dir))


def estimate_sale_prices(spark: SparkSession, data_dir: str, cut: dt.date = dt.date(2016, 1, 1)) -> DataFrame:
    cleaned = cut_lineage(housing.clean_rows(_sales(spark, data_dir)))
    return price_estimates.estimate_sale_prices(cleaned, cut)
