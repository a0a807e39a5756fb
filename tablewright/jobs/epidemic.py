"""Epidemic jobs over a folder holding ``death_panel`` and ``vaccination_panel``.

Each function takes ``(spark, data_dir)`` plus optional parameters and returns
the job's result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import (
    combined_panel,
    epidemic,
    epidemic_repair,
    epidemic_trends,
    epidemic_views,
    epidemic_waves as waves,
    panel_checks,
)
from tablewright.session import output_path
from tablewright.sources.ingest import load_export
from tablewright.sources.schemas import DEATH_PANEL, VACCINATION_PANEL
from tablewright.sources.sinks import write_snapshot
from tablewright.sources.tables import scan_table, table_path


def _deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "death_panel")


def _vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "vaccination_panel")


def rollup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.rollup_rows(_deaths(spark, data_dir))


def country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.country_rows(_deaths(spark, data_dir))


def vaccination_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.vaccination_rows(_vaccinations(spark, data_dir))


def case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.case_series(_deaths(spark, data_dir))


def fatality_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.fatality_ratio(_deaths(spark, data_dir))


def fatality_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.fatality_percent(_deaths(spark, data_dir))


def infection_percent(spark: SparkSession, data_dir: str, needle: str = epidemic.DEFAULT_NEEDLE) -> DataFrame:
    return epidemic.infection_percent(_deaths(spark, data_dir), needle)


def peak_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.peak_infection(_deaths(spark, data_dir))


def peak_death_rate(spark: SparkSession, data_dir: str, numeric: bool = False) -> DataFrame:
    return epidemic.peak_death_rate(_deaths(spark, data_dir), numeric)


def peak_deaths_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.peak_deaths_by_country(_deaths(spark, data_dir))


def peak_deaths_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.peak_deaths_by_continent(_deaths(spark, data_dir))


def peak_deaths_by_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.peak_deaths_by_rollup(_deaths(spark, data_dir))


def daily_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.daily_vaccinations(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def total_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.total_vaccinations(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def running_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.running_vaccinations(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def previous_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.previous_vaccinations(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.vaccination_coverage(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def daily_smokers(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.daily_smokers(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def smoker_summary(spark: SparkSession, data_dir: str, numeric: bool = False) -> DataFrame:
    return epidemic.smoker_summary(_deaths(spark, data_dir), _vaccinations(spark, data_dir), numeric)


def smoking_impact(spark: SparkSession, data_dir: str, numeric: bool = False) -> DataFrame:
    return epidemic.smoking_impact(_deaths(spark, data_dir), _vaccinations(spark, data_dir), numeric=numeric)


def male_smoker_rates(spark: SparkSession, data_dir: str, needle: str = epidemic.DEFAULT_NEEDLE) -> DataFrame:
    return epidemic.male_smoker_rates(_deaths(spark, data_dir), _vaccinations(spark, data_dir), needle)


def female_smoker_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic.female_smoker_rates(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def publish_epidemic_views(
    spark: SparkSession, data_dir: str, needle: str = epidemic.DEFAULT_NEEDLE, global_scope: bool = False
) -> DataFrame:
    return epidemic_views.publish_epidemic_views(
        _deaths(spark, data_dir), _vaccinations(spark, data_dir), needle, global_scope
    )


def load_death_panel(
    spark: SparkSession, data_dir: str, target: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Ingest the raw death panel into a typed table (under the shared folder by default)."""
    source = table_path(data_dir, "death_panel", fmt)
    target = target or output_path(spark, "load_death_panel", source)
    return load_export(spark, source, DEATH_PANEL, target, fmt)


def load_vaccination_panel(
    spark: SparkSession, data_dir: str, target: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Ingest the raw vaccination panel into a typed table (under the shared folder by default)."""
    source = table_path(data_dir, "vaccination_panel", fmt)
    target = target or output_path(spark, "load_vaccination_panel", source)
    return load_export(spark, source, VACCINATION_PANEL, target, fmt)


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_checks.rollup_reconciliation(_deaths(spark, data_dir))


def text_max_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_checks.text_max_mismatch(_deaths(spark, data_dir))


def panel_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_checks.panel_key_repeats(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def vaccination_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_checks.vaccination_gaps(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def numeric_text_audit(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return panel_checks.numeric_text_audit(_deaths(spark, data_dir), _vaccinations(spark, data_dir), strict)


def latest_country_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic_trends.latest_country_status(_deaths(spark, data_dir))


def continent_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic_trends.continent_daily_totals(_deaths(spark, data_dir))


def weekly_cases_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic_trends.weekly_cases_deaths(_deaths(spark, data_dir))


def peak_new_cases_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic_trends.peak_new_cases_day(_deaths(spark, data_dir))


def smoking_death_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic_trends.smoking_death_correlation(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


# Ingestion keeps every row and value: the typed tables equal the raw ones.
LOAD_DEATH_PANEL_SQL = "SELECT * FROM death_panel"
LOAD_VACCINATION_PANEL_SQL = "SELECT * FROM vaccination_panel"


def first_vaccination_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic_trends.first_vaccination_day(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def weekly_vaccination_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    return epidemic_trends.weekly_vaccination_pace(_deaths(spark, data_dir), _vaccinations(spark, data_dir))


def prepare_epidemic_panel(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Combine both panels into one typed table, each location-day once, and store it."""
    sources = [table_path(data_dir, name) for name in ("death_panel", "vaccination_panel")]
    target = target or output_path(spark, "prepare_epidemic_panel", *sources)
    panel = combined_panel.prepared_panel(_deaths(spark, data_dir), _vaccinations(spark, data_dir))
    return write_snapshot(panel, target, inputs=sources)


def permanent_epidemic_views(spark: SparkSession, data_dir: str, needle: str = "Pakistan") -> DataFrame:
    """Publish the ten exploration views in the catalog, for a dashboard in another session."""
    return epidemic_views.create_permanent_views(
        spark, table_path(data_dir, "death_panel"), table_path(data_dir, "vaccination_panel"), needle
    )


def epidemic_waves(spark: SparkSession, data_dir: str, threshold: float = 50) -> DataFrame:
    return waves.epidemic_waves(_deaths(spark, data_dir), threshold)


def death_lag_by_country(spark: SparkSession, data_dir: str, max_lag: int = 42) -> DataFrame:
    return waves.death_lag_by_country(_deaths(spark, data_dir), max_lag)


def repair_epidemic_series(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store gap-free series of cases and deaths that never fall; a rerun replaces them."""
    source = table_path(data_dir, "death_panel")
    target = target or output_path(spark, "repair_epidemic_series", source)
    return write_snapshot(epidemic_repair.repair_epidemic_series(_deaths(spark, data_dir)), target, inputs=[source])
