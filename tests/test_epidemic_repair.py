"""Repaired series of totals, by hand and against the reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tablewright.jobs import epidemic as jobs
from tablewright.plans import epidemic_repair
from tests.sqlcheck import assert_same_rows

START = dt.datetime(2020, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = jobs.repair_epidemic_series(spark, data_dir)
    assert assert_same_rows(found, data_dir, epidemic_repair.REPAIR_EPIDEMIC_SERIES_SQL)
    again = jobs.repair_epidemic_series(spark, data_dir)
    assert again.inputFiles() and again.count() == found.sparkSession.read.parquet(*again.inputFiles()).count()


def test_gaps_corrections_and_copies(spark):
    # Made-up totals: days 3 and 4 have no row, and day 6 corrects the total of day 5.
    cases = {0: None, 1: -5.0, 2: 10.0, 5: 50.0, 6: 40.0, 7: None}
    deaths = {0: " 1 ", 1: "2.5", 2: "3", 5: None, 6: "", 7: "13"}
    panel = [("A", START + dt.timedelta(days=d), cases[d], deaths[d]) for d in cases]
    df = spark.createDataFrame(panel * 2, "location string, date timestamp_ntz, total_cases double, total_deaths string")
    found = epidemic_repair.repair_epidemic_series(df).orderBy("date").collect()
    assert [r.total_cases for r in found] == [None, 0, 10, 20, 30, 40, 40, None]
    assert [r.new_cases for r in found] == [None, 0, 10, 10, 10, 10, 0, None]
    assert [r.total_deaths for r in found] == [1, 2, 3, 5, 7, 9, 11, 13]
    assert sum(r.new_deaths for r in found) == 13
