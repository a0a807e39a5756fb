"""Waves and death lags on series made up by hand, and against their reference SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tablewright.jobs import epidemic as jobs
from tablewright.plans import epidemic_waves
from tests.sqlcheck import assert_same_rows, rows

PANEL = (
    "continent string, location string, date timestamp_ntz, population double, "
    "new_cases double, new_deaths string"
)
START = dt.datetime(2020, 3, 1)


def series(spark, cases, deaths=None, location="A", people=100_000.0, continent="Europe"):
    """One row for each day, but none where ``cases`` says "gap"."""
    deaths = deaths or [None] * len(cases)
    return spark.createDataFrame(
        [
            (continent, location, START + dt.timedelta(days=i), people, c, d)
            for i, (c, d) in enumerate(zip(cases, deaths))
            if c != "gap"
        ],
        PANEL,
    )


def day(number):
    return (START + dt.timedelta(days=number)).date()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["epidemic_waves", "death_lag_by_country"])
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    sql = getattr(epidemic_waves, f"{name.upper()}_SQL")
    assert assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, sql)


def test_two_waves_over_missing_days_and_ties(spark):
    cases = [0.0, 50.0, "gap", None, 0.0, 0.0, 0.0, 0.0, 0.0, 60.0, 0.0]
    deaths = [None, " 2 ", None, "1", "x", "", None, "9", None, "4", None]
    found = epidemic_waves.epidemic_waves(series(spark, cases, deaths))
    assert sorted(rows(found)) == [
        ("A", 1, day(1), day(7), day(1), 50.0, 50.0, 12),
        ("A", 2, day(9), day(10), day(9), 60.0, 60.0, 4),
    ]


def test_neighbouring_waves_copies_and_countries_without_people(spark):
    dip = [50.0] + [0.0] * 6 + [49.0, 1.0]
    a = series(spark, dip)
    panel = a.union(a).union(series(spark, dip, location="B", people=None))
    panel = panel.union(series(spark, dip, location="C", people=0.0))
    panel = panel.union(series(spark, dip, location="World", continent=None))
    found = sorted(rows(epidemic_waves.epidemic_waves(panel)))
    assert found == [
        ("A", 1, day(0), day(6), day(0), 50.0, 50.0, 0),
        ("A", 2, day(8), day(8), day(8), 50.0, 1.0, 0),
    ]
    assert epidemic_waves.epidemic_waves(a.limit(0)).isEmpty()


@pytest.mark.parametrize("lag", [0, 13, 42])
def test_a_known_lag_is_found(spark, lag):
    pick = random.Random(lag)
    cases = [float(pick.randint(100, 999)) * 10 for _ in range(120)]
    deaths = [None] * lag + [f"{int(c / 10)} " for c in cases]
    found = rows(epidemic_waves.death_lag_by_country(series(spark, cases, deaths[:120])))
    assert found == [("A", lag, 1.0, 120 - lag, 10.0)]


def test_the_shortest_of_equal_lags_wins_and_constant_series_have_none(spark):
    weekly = [10.0, 20.0, 30.0, 40.0, 30.0, 20.0, 10.0] * 12
    deaths = [None] * 3 + [str(int(c)) for c in weekly]
    panel = series(spark, weekly, deaths[: len(weekly)])
    panel = panel.union(series(spark, [5.0] * 60, [str(i) for i in range(60)], location="B"))
    assert [r[:2] for r in rows(epidemic_waves.death_lag_by_country(panel))] == [("A", 3)]
