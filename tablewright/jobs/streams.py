"""Streaming jobs over a folder holding the raw tables.

Each job treats its raw table in ``data_dir``, a file or a folder of files, as the
landing folder's content, keeps its state and checkpoint under the shared folder, runs until
it has caught up with everything present and returns the stored result.
Running a job again resumes from its checkpoint: files already processed are
not read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.retail import DEFAULT_YEAR, HOME_MARKET
from tablewright.session import output_path
from tablewright.sources.tables import table_path
from tablewright.streaming import panels, retail, sales, visits


def _landing(data_dir: str, table: str) -> str:
    """A table's own path, be it one file or a folder of part files.

    Written as a pattern, because a stream takes a plain path for a folder.
    """
    return table_path(data_dir, table).removesuffix("t") + "[t]"


def _places(spark: SparkSession, job: str, data_dir: str, *tables: str) -> tuple[str, str]:
    base = output_path(spark, job, *[table_path(data_dir, t) for t in tables])
    return f"{base}/state", f"{base}/checkpoint"


def stream_panel_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    state, checkpoint = _places(spark, "stream_panel_dedupe", data_dir, "death_panel")
    return panels.dedupe_panel_stream(spark, _landing(data_dir, "death_panel"), f"{state}/table", checkpoint)


def stream_running_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    state, checkpoint = _places(spark, "stream_running_vaccinations", data_dir, "death_panel", "vaccination_panel")
    return panels.running_vaccinations_stream(
        spark,
        _landing(data_dir, "death_panel"),
        _landing(data_dir, "vaccination_panel"),
        state,
        checkpoint,
    )


def stream_dedupe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    state, checkpoint = _places(spark, "stream_dedupe_sales", data_dir, "property_sales")
    return sales.dedupe_sales_stream(spark, _landing(data_dir, "property_sales"), state, checkpoint)


def stream_monthly_revenue(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    state, checkpoint = _places(spark, f"stream_monthly_revenue_{year}", data_dir, "retail_lines")
    return retail.monthly_revenue_stream(
        spark, _landing(data_dir, "retail_lines"), f"{state}/table", checkpoint, year
    )


def stream_country_demand(spark: SparkSession, data_dir: str, exclude: str = HOME_MARKET) -> DataFrame:
    state, checkpoint = _places(spark, "stream_country_demand", data_dir, "retail_lines")
    return retail.country_demand_stream(
        spark, _landing(data_dir, "retail_lines"), f"{state}/table", checkpoint, exclude
    )


def stream_customer_visits(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    state, checkpoint = _places(spark, f"stream_customer_visits_{gap_minutes}", data_dir, "retail_lines")
    return visits.customer_visits_stream(
        spark, _landing(data_dir, "retail_lines"), state, checkpoint, gap_minutes
    )
