"""Inputs that once gave wrong results: late files, folder tables, large amounts, equal rates."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tablewright.functions.dates import in_year
from tablewright.functions.numbers import money
from tablewright.jobs import retail, streams
from tablewright.operators import fill_from_peers
from tablewright.plans.epidemic_trends import smoking_death_correlation


def test_stream_reads_folder_tables_and_files_dated_long_ago(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/retail_lines.parquet")
    folder = f"{scratch}/retail_lines.parquet"
    lines.filter("Quantity % 2 = 0").write.parquet(folder)
    streams.stream_country_demand(spark, scratch)
    known = set(os.listdir(folder))
    lines.filter("NOT Quantity <=> Quantity OR Quantity % 2 != 0 OR Quantity IS NULL").write.mode("append").parquet(folder)
    long_ago = time.time() - 10 * 86400
    for name in set(os.listdir(folder)) - known:
        os.utime(f"{folder}/{name}", (long_ago, long_ago))
    got = {tuple(r) for r in streams.stream_country_demand(spark, scratch).collect()}
    assert got == {tuple(r) for r in retail.country_demand(spark, scratch).collect()}


def test_year_bounds_ignore_the_process_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        inside = in_year("t", 2011)
    finally:
        monkeypatch.undo()
        time.tzset()
    text = ["2010-12-31 23:59:59", "2011-01-01 00:00:00", "2011-12-31 23:59:59", "2012-01-01 01:00:00"]
    rows = spark.createDataFrame([(t,) for t in text], "t string").select(F.col("t").cast("timestamp_ntz"))
    found = rows.filter(inside).orderBy("t").collect()
    assert [r.t for r in found] == [dt.datetime(2011, 1, 1), dt.datetime(2011, 12, 31, 23, 59, 59)]


def test_large_amounts_sum(spark):
    rows = spark.createDataFrame([(1e12,), (0.25,)], "v double")
    assert float(rows.agg(F.sum(money("v"))).first()[0]) == 1e12 + 0.25


def test_correlation_of_equal_rates_and_of_no_country(spark):
    deaths = [("A", "Asia", dt.datetime(2021, 1, 1), 100.0, "5"), ("B", "Asia", dt.datetime(2021, 1, 1), 100.0, "7")]
    smokers = [(d[0], d[1], d[2], "20", "10") for d in deaths]
    left = spark.createDataFrame(
        deaths, "location string, continent string, date timestamp_ntz, population double, total_deaths string"
    )
    right = spark.createDataFrame(
        smokers, "location string, continent string, date timestamp_ntz, male_smokers string, female_smokers string"
    )
    rows = {tuple(r) for r in smoking_death_correlation(left, right).collect()}
    assert rows == {("Asia", 2, None), (None, 2, None)}
    assert [tuple(r) for r in smoking_death_correlation(left.limit(0), right).collect()] == [(None, 0, None)]


def test_rows_of_one_key_are_filled_over_several_tasks(spark):
    rows = spark.range(4000).selectExpr("id", "'hot' AS k", "if(id = 7, 'x', NULL) AS v")
    filled = fill_from_peers(rows, "k", "v")
    assert filled.filter("v = 'x'").count() == 4000
