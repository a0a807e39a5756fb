"""Epidemic panel queries against their reference SQL, plus order, laws and plans."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.jobs import epidemic as jobs
from tablewright.plans import combined_panel, epidemic, epidemic_trends, epidemic_views, panel_checks
from tablewright.plans.panel_checks import UnparsableNumbers
from tablewright.sources.tables import scan_table
from tests.sqlcheck import assert_same_rows, rows

CASES = {
    "rollup_rows": epidemic.ROLLUP_ROWS_SQL,
    "country_rows": epidemic.COUNTRY_ROWS_SQL,
    "vaccination_rows": epidemic.VACCINATION_ROWS_SQL,
    "case_series": epidemic.CASE_SERIES_SQL,
    "fatality_ratio": epidemic.FATALITY_RATIO_SQL,
    "fatality_percent": epidemic.FATALITY_PERCENT_SQL,
    "infection_percent": epidemic.INFECTION_PERCENT_SQL,
    "peak_infection": epidemic.PEAK_INFECTION_SQL,
    "peak_death_rate": epidemic.PEAK_DEATH_RATE_SQL,
    "peak_deaths_by_country": epidemic.PEAK_DEATHS_BY_COUNTRY_SQL,
    "peak_deaths_by_continent": epidemic.PEAK_DEATHS_BY_CONTINENT_SQL,
    "peak_deaths_by_rollup": epidemic.PEAK_DEATHS_BY_ROLLUP_SQL,
    "daily_vaccinations": epidemic.DAILY_VACCINATIONS_SQL,
    "total_vaccinations": epidemic.TOTAL_VACCINATIONS_SQL,
    "running_vaccinations": epidemic.RUNNING_VACCINATIONS_SQL,
    "previous_vaccinations": epidemic.PREVIOUS_VACCINATIONS_SQL,
    "vaccination_coverage": epidemic.VACCINATION_COVERAGE_SQL,
    "daily_smokers": epidemic.DAILY_SMOKERS_SQL,
    "male_smoker_rates": epidemic.MALE_SMOKER_RATES_SQL,
    "female_smoker_rates": epidemic.FEMALE_SMOKER_RATES_SQL,
    "smoker_summary": epidemic.SMOKER_SUMMARY_SQL,
    "smoking_impact": epidemic.SMOKING_IMPACT_SQL,
    "rollup_reconciliation": panel_checks.ROLLUP_RECONCILIATION_SQL,
    "text_max_mismatch": panel_checks.TEXT_MAX_MISMATCH_SQL,
    "panel_key_repeats": panel_checks.PANEL_KEY_REPEATS_SQL,
    "vaccination_gaps": panel_checks.VACCINATION_GAPS_SQL,
    "numeric_text_audit": panel_checks.NUMERIC_TEXT_AUDIT_SQL,
    "latest_country_status": epidemic_trends.LATEST_COUNTRY_STATUS_SQL,
    "continent_daily_totals": epidemic_trends.CONTINENT_DAILY_TOTALS_SQL,
    "weekly_cases_deaths": epidemic_trends.WEEKLY_CASES_DEATHS_SQL,
    "peak_new_cases_day": epidemic_trends.PEAK_NEW_CASES_DAY_SQL,
    "smoking_death_correlation": epidemic_trends.SMOKING_DEATH_CORRELATION_SQL,
    "first_vaccination_day": epidemic_trends.FIRST_VACCINATION_DAY_SQL,
    "weekly_vaccination_pace": epidemic_trends.WEEKLY_VACCINATION_PACE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, CASES[name])


def _is_sorted(values, key=lambda v: v):
    keys = [key(v) for v in values]
    return all(a <= b for a, b in zip(keys, keys[1:]))


def test_listings_are_ordered_by_location_then_date(spark, odd):
    for name in ("rollup_rows", "country_rows", "vaccination_rows", "case_series", "fatality_ratio"):
        got = [(r["location"], r["date"]) for r in getattr(jobs, name)(spark, odd).collect()]
        assert _is_sorted([(loc.encode(), d) for loc, d in got]), name


def test_descending_reports_put_nulls_last(spark, odd):
    values = [r.pop_infected for r in jobs.peak_infection(spark, odd).collect()]
    present = [v for v in values if v is not None]
    assert values[: len(present)] == present and _is_sorted(present[::-1])
    deaths = [r.DEATH for r in jobs.peak_deaths_by_continent(spark, odd).collect()]
    assert _is_sorted([d for d in deaths if d is not None][::-1])
    populations = [r.Population for r in jobs.total_vaccinations(spark, odd).collect()]
    nulls = sum(p is None for p in populations)
    assert all(p is None for p in populations[:nulls]) and _is_sorted(populations[nulls:])


def test_needle_ignores_case(spark, sf001):
    lower = rows(epidemic.infection_percent(jobs._deaths(spark, sf001), "stan"))
    upper = rows(epidemic.infection_percent(jobs._deaths(spark, sf001), "STAN"))
    assert sorted(map(repr, lower)) == sorted(map(repr, upper)) and lower


def test_prior_plus_day_equals_running_total(spark, odd):
    df = jobs.vaccination_coverage(spark, odd)
    doses = F.when(F.trim("New_vaccinations").rlike("^-?[0-9]+$"), F.trim("New_vaccinations").cast("bigint"))
    bad = df.filter(
        F.col("Previos_Vacc").isNotNull() & (F.col("Previos_Vacc") + doses != F.col("RollingPeopleVaccinated"))
    )
    assert bad.count() == 0


def test_text_and_numeric_maxima_differ(spark, sf001):
    text = {r.location: r.highest_Death for r in jobs.peak_death_rate(spark, sf001).collect()}
    numeric = {r.location: r.highest_Death for r in jobs.peak_death_rate(spark, sf001, numeric=True).collect()}
    assert any(t is not None and int(t.strip() or 0) != n for (loc, t), n in zip(text.items(), numeric.values()))


def test_strict_audit_names_the_bad_columns(spark, sf001):
    with pytest.raises(UnparsableNumbers, match="total_deaths"):
        jobs.numeric_text_audit(spark, sf001, strict=True)


def test_published_views_hold_their_queries_rows(spark, sf001):
    summary = {r.view_name: r.rows for r in jobs.publish_epidemic_views(spark, sf001).collect()}
    queries = epidemic_views.view_queries(jobs._deaths(spark, sf001), jobs._vaccinations(spark, sf001))
    for name, query in queries.items():
        expected = Counter(rows(query()))
        assert Counter(rows(spark.table(name))) == expected
        assert summary[name] == expected.total()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_permanent_views_hold_their_queries_rows_in_another_session(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    spark.sql("CREATE DATABASE IF NOT EXISTS dashboard")
    spark.catalog.setCurrentDatabase("dashboard")
    try:
        summary = {r.view_name: r.row_count for r in jobs.permanent_epidemic_views(spark, path, "STAN").collect()}
        queries = epidemic_views.view_queries(jobs._deaths(spark, path), jobs._vaccinations(spark, path), "stan")
        for name, query in queries.items():
            view = spark.newSession().table(f"dashboard.{name}")
            assert view.dtypes == query().dtypes, name
            expected = Counter(rows(query()))
            assert Counter(rows(view)) == expected, name
            assert summary[name] == expected.total()
    finally:
        spark.catalog.setCurrentDatabase("default")
        spark.sql("DROP DATABASE dashboard CASCADE")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prepared_panel_matches_its_sql(spark, data_root, scratch, folder):
    for _ in range(2):  # a rerun leaves the same table
        panel = jobs.prepare_epidemic_panel(spark, f"{data_root}/{folder}", target=f"{scratch}/panel")
        assert_same_rows(panel, f"{data_root}/{folder}", combined_panel.PREPARED_PANEL_SQL)


def test_numeric_maxima_beat_text_maxima(spark):
    # Made-up panels: as text, '999' and '9.5' are the largest values.
    day = dt.datetime(2021, 1, 1)
    deaths = spark.createDataFrame(
        [("Asia", "Testland", day, 1000.0, 5.0, "999"), ("Asia", "Testland", day.replace(day=2), 1000.0, 6.0, "1000 ")],
        "continent string, location string, date timestamp_ntz, population double, total_cases double, total_deaths string",
    )
    vaccinations = spark.createDataFrame(
        [("Testland", day, "7", "9.5", "3"), ("Testland", day.replace(day=2), "10", "10.5", "x")],
        "location string, date timestamp_ntz, total_tests string, male_smokers string, female_smokers string",
    )
    (text,) = epidemic.smoker_summary(deaths, vaccinations).collect()
    assert (text.T_Deaths, text.T_Tests, text.Perc_M_Smok, text.Perc_F_Smok) == ("999", "7", "9.5", "x")
    (number,) = epidemic.smoker_summary(deaths, vaccinations, numeric=True).collect()
    assert (number.T_Deaths, number.T_Tests, number.Perc_M_Smok, number.Perc_F_Smok) == (1000, 10, 10.5, 3.0)
    (impact,) = epidemic.smoking_impact(deaths, vaccinations, numeric=True).collect()
    assert (impact.Total_deaths, impact.Male_Smokers) == (1000, 10.5)


def test_loaded_panels_equal_the_raw_ones(spark, sf001, scratch):
    loaded = jobs.load_death_panel(spark, sf001, target=f"{scratch}/deaths")
    first = assert_same_rows(loaded, sf001, "SELECT * FROM death_panel")
    again = jobs.load_death_panel(spark, sf001, target=f"{scratch}/deaths")
    assert sorted(map(repr, rows(again))) == sorted(map(repr, first))


def test_joined_reports_use_no_python_and_no_cartesian_product(spark, sf001):
    for name in ("vaccination_coverage", "smoking_impact", "female_smoker_rates"):
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoop" not in plan


def test_first_vaccination_day_reads_coverage_as_of_the_target(spark):
    # Made-up panels: one country with rows on days 1, 2, 5 and 40 only.
    def day(n):
        return dt.datetime(2021, 1, 1) + dt.timedelta(days=n - 1)

    deaths = spark.createDataFrame(
        [("AAAA", "Europe", "Testland", day(n), 1000.0) for n in (1, 2, 5, 40)],
        "iso_code string, continent string, location string, date timestamp_ntz, population double",
    )
    vaccinations = spark.createDataFrame(
        [("Testland", day(1), None), ("Testland", day(2), "10"), ("Testland", day(5), "20"), ("Testland", day(40), "5")],
        "location string, date timestamp_ntz, new_vaccinations string",
    )
    (row,) = epidemic_trends.first_vaccination_day(deaths, vaccinations).collect()
    assert row.first_vaccination_day == dt.date(2021, 1, 2)
    # Day 32 has no row: the coverage of day 5 (30 doses per 1000 people) holds.
    assert row.coverage_30 == 3.0
    # Days 92 and 182 lie after the last joined day.
    assert row.coverage_90 is None and row.coverage_180 is None


@pytest.mark.parametrize("name", ["vaccination_coverage", "female_smoker_rates"])
def test_copies_of_one_day_are_spread_over_tasks(spark, odd, name):
    deaths, vaccinations = (scan_table(spark, odd, t) for t in ("death_panel", "vaccination_panel"))
    day = deaths.join(vaccinations.select("location", "date"), ["location", "date"]).filter("continent IS NOT NULL")
    copies = day.select(*deaths.columns).limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(200_000))))
    result = getattr(epidemic, name)(deaths.union(copies.drop("copy")), vaccinations)
    tasks = [r["count"] for r in result.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) > 200_000
    assert max(tasks) < sum(tasks) / 2
