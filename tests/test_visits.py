"""Customer visits merged from lines that land in any order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.sources.schemas import RETAIL_LINES
from tablewright.sources.tables import scan_table
from tablewright.streaming import visits
from tests.sqlcheck import assert_same_rows, rows
from tests.test_streaming import land


def test_visits_equal_one_pass_over_all_lines_whatever_the_order(spark, odd, scratch):
    lines = scan_table(spark, odd, "retail_lines")
    part = F.pmod(F.xxhash64("InvoiceNo", "StockCode"), F.lit(3))
    late = F.col("InvoiceDate") < "2011-06-01"
    land(lines, f"{scratch}/landing", [~late & (part > 0), late, ~late & (part == 0)])
    args = (spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ck")
    found = visits.customer_visits_stream(*args, files_per_batch=1)
    assert_same_rows(found, odd, visits.STREAM_CUSTOMER_VISITS_SQL)
    # A restart with nothing new changes nothing.
    assert_same_rows(visits.customer_visits_stream(*args), odd, visits.STREAM_CUSTOMER_VISITS_SQL)


@pytest.mark.parametrize("late_minute, expected", [(25, 1), (40, 2), (29, 1), (20, 2), (60, 2), (90, 3)])
def test_a_late_line_connects_visits_less_than_the_gap_away(spark, scratch, late_minute, expected):
    start = dt.datetime(2011, 3, 27, 1, 50)

    def line(minute, invoice):
        return (invoice, "A", None, 2, start + dt.timedelta(minutes=minute), 1.5, 7, "France")

    landed = [line(0, "1"), line(50, "2")], [line(late_minute, "1")]
    for number, some in enumerate(landed):
        spark.createDataFrame(some, RETAIL_LINES).coalesce(1).write.parquet(f"{scratch}/landing/{number}")
        args = (spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ck")
        found = rows(visits.customer_visits_stream(*args))
    assert len(found) == expected
    assert sum(visit[4] for visit in found) == 3
    if expected == 1:
        assert found[0] == (7, start, start + dt.timedelta(minutes=50), 2, 3, 9.0)
