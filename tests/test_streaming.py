"""Streaming and incremental jobs: late rows, restarts and repeated batches.

Each test lands a table in several files, oldest data last where that makes
rows late, and checks the stored result against the batch job on the same rows.
"""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import functions as F

from tablewright.plans import epidemic, housing, retail
from tablewright.sources.tables import scan_table
from tablewright.streaming import panels, sales
from tablewright.streaming import retail as retail_streams
from tests.sqlcheck import rows


def land(df, folder: str, batches: list) -> None:
    """Write each filter of ``df`` as its own landing file, in order."""
    for i, cond in enumerate(batches):
        df.filter(cond).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={i:03d}")
        time.sleep(0.05)


def same(a, b) -> bool:
    return Counter(map(repr, rows(a))) == Counter(map(repr, rows(b)))


def test_panel_dedupe_drops_late_repeats(spark, odd, scratch):
    deaths = scan_table(spark, odd, "death_panel")
    late = F.col("date") < "2020-06-01"
    land(deaths, f"{scratch}/landing", [~late, late, late])
    out = panels.dedupe_panel_stream(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck", files_per_batch=1)
    assert same(out, deaths.distinct())
    again = panels.dedupe_panel_stream(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck")
    assert again.count() == deaths.distinct().count()


def test_running_vaccinations_revise_later_days(spark, odd, scratch):
    deaths = scan_table(spark, odd, "death_panel")
    vaccs = scan_table(spark, odd, "vaccination_panel")
    early = F.col("date") < "2021-01-15"
    land(deaths, f"{scratch}/d", [~early, early])
    land(vaccs, f"{scratch}/v", [~early, early])
    args = (spark, f"{scratch}/d", f"{scratch}/v", f"{scratch}/state", f"{scratch}/ck")
    out = panels.running_vaccinations_stream(*args, files_per_batch=1)
    expected = epidemic.running_vaccinations(deaths, vaccs, ordered=False)
    assert same(out, expected)
    assert same(panels.running_vaccinations_stream(*args), expected)
    # The rows kept grow with the input, not with the number of batches, and any session can read the result.
    assert spark.read.parquet(f"{scratch}/state/raw").count() == deaths.count() + vaccs.count()
    assert same(spark.newSession().read.parquet(f"{scratch}/state/table"), expected)


def test_dedupe_sales_replaces_a_kept_row_with_a_smaller_late_id(spark, odd, scratch):
    sales_df = scan_table(spark, odd, "property_sales")
    cut = sales_df.approxQuantile("UniqueID", [0.5], 0.0)[0]
    land(sales_df, f"{scratch}/landing", [F.col("UniqueID") > cut, F.col("UniqueID") <= cut])
    out = sales.dedupe_sales_stream(spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ck", files_per_batch=1)
    assert same(out, housing.dedupe_sales(sales_df))


def test_incremental_clean_equals_a_full_clean_for_any_split(spark, odd, scratch):
    sales_df = scan_table(spark, odd, "property_sales")
    year = F.year("SaleDate")
    # Newest sales first, then older ones, then the first batch again.
    land(sales_df, f"{scratch}/landing", [year >= 2016, year < 2015, year == 2015, year >= 2016])
    out = sales.incremental_clean_stream(
        spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ck", files_per_batch=1
    )
    assert same(out, housing.clean_rows(sales_df))
    snapshot = sales.compact(out, f"{scratch}/snapshot")
    assert snapshot.count() == housing.clean_rows(sales_df).count()


def test_incremental_clean_refills_an_earlier_row(spark, scratch):
    import datetime as dt

    from tablewright.sources.schemas import PROPERTY_SALES

    def sale(uid, address, when):
        # Made-up sale records for the test.
        return (uid, "P-1", "SINGLE FAMILY", address, when, 10.0 + uid, f"REF-{uid}", "Y", None,
                None, None, None, None, None)

    first = spark.createDataFrame([sale(1, None, dt.datetime(2014, 1, 1))], PROPERTY_SALES)
    second = spark.createDataFrame([sale(2, "9 ELM, TOWN", dt.datetime(2016, 1, 1))], PROPERTY_SALES)
    first.write.parquet(f"{scratch}/landing/batch=000")
    args = (spark, f"{scratch}/landing", f"{scratch}/state", f"{scratch}/ck")
    before = {r.UniqueID: r.Prop_Split_City for r in sales.incremental_clean_stream(*args).collect()}
    assert before == {1: None}
    time.sleep(0.05)
    second.write.parquet(f"{scratch}/landing/batch=001")
    after = {r.UniqueID: r.Prop_Split_City for r in sales.incremental_clean_stream(*args).collect()}
    assert after == {1: " TOWN", 2: " TOWN"}


def test_retail_streams_count_late_invoices(spark, odd, scratch):
    lines = scan_table(spark, odd, "retail_lines")
    late = F.col("InvoiceDate") < "2011-06-01"
    land(lines, f"{scratch}/landing", [~late, late])
    months = retail_streams.monthly_revenue_stream(
        spark, f"{scratch}/landing", f"{scratch}/months", f"{scratch}/ck1", files_per_batch=1
    )
    assert same(months, retail.monthly_revenue(lines))
    demand = retail_streams.country_demand_stream(
        spark, f"{scratch}/landing", f"{scratch}/demand", f"{scratch}/ck2", files_per_batch=1
    )
    assert same(demand, retail.country_totals(lines))
