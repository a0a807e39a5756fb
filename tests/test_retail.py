"""Retail reports against their reference SQL, plus order, bounds and plans."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.jobs import retail as jobs
from tablewright.plans import retail, retail_market
from tests.sqlcheck import assert_same_rows, duck, rows

CASES = {
    name: getattr(retail, f"{name.upper()}_SQL")
    for name in [
        "earliest_invoices",
        "invoice_calendar",
        "product_descriptions",
        "valid_sales",
        "monthly_revenue",
        "top_countries",
        "top_customers",
        "country_demand",
        "assign_continent",
        "continent_demand",
        "customer_countries",
        "monthly_sales_value",
        "country_month_revenue",
        "invalid_lines_by_country",
        "daily_revenue_running",
        "customer_recency_frequency_value",
        "cancellation_rate_by_country",
        "repeat_customer_share",
    ]
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, CASES[name])


@pytest.mark.parametrize("name", ["earliest_invoices", "top_countries", "top_customers", "country_demand"])
def test_ordered_reports_keep_the_order_their_sql_states(spark, odd, name):
    assert rows(getattr(jobs, name)(spark, odd)) == duck(odd, CASES[name])


def test_prepared_table_is_a_snapshot(spark, sf001, scratch):
    prepared = jobs.prepare_retail_lines(spark, sf001, target=f"{scratch}/prepared")
    assert_same_rows(prepared, sf001, retail.PREPARE_RETAIL_LINES_SQL)


def test_revenue_laws(spark, odd):
    monthly = {r.Invoice_month: r.Revenue for r in jobs.monthly_revenue(spark, odd).collect()}
    values = {r.Invoice_month: r.Revenue for r in jobs.monthly_sales_value(spark, odd).collect()}
    assert monthly == values
    by_country = Counter()
    for r in jobs.country_month_revenue(spark, odd).filter("Invoice_year = 2011").collect():
        by_country[r.Invoice_month] += r.Revenue
    assert all(abs(by_country[m] - v) < 1e-6 for m, v in monthly.items())
    invalid = sum(r.lines for r in jobs.invalid_lines_by_country(spark, odd).collect())
    assert invalid + jobs.valid_sales(spark, odd).count() == jobs._lines(spark, odd).count()


def test_two_country_customer_takes_two_places_with_full_totals(spark):
    # Made-up invoice lines for the test.
    lines = spark.createDataFrame(
        [("1", "A", "X", 1, None, 10.0, 7, "France"), ("2", "B", "Y", 1, None, 5.0, 7, "Spain")],
        "InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate timestamp_ntz, "
        "UnitPrice double, CustomerID bigint, Country string",
    )
    got = [tuple(r) for r in retail.top_customers(lines).collect()]
    assert got == [(7, "France", 15.0, 2), (7, "Spain", 15.0, 2)]


def test_unmapped_and_null_countries(spark):
    lines = spark.createDataFrame(
        [("1", "A", "X", 1, None, 1.0, 7, "Unspecified"), ("2", "B", "Y", 1, None, 1.0, 7, None)],
        "InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate timestamp_ntz, "
        "UnitPrice double, CustomerID bigint, Country string",
    )
    assert [tuple(r) for r in retail.continent_demand(lines).collect()] == [(None, 1.0, 1)]


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    exact = {}
    for r in jobs._lines(spark, sf001).filter(F.col("CustomerID").isNotNull()).groupBy("Country").agg(
        F.countDistinct("CustomerID").alias("d")
    ).collect():
        exact[r.Country] = r.d
    for r in jobs.approx_distinct_customers_by_country(spark, sf001).collect():
        assert abs(r.customers - exact[r.Country]) <= 0.05 * exact[r.Country]
        assert r.customers <= r.lines


def test_top_products_within_the_error_bound(spark, sf001):
    k = 20
    q = Counter()
    for r in retail.valid_sales(jobs._lines(spark, sf001)).groupBy("StockCode").agg(F.sum("Quantity").alias("q")).collect():
        q[r.StockCode] = r.q
    e = 0.001 * sum(q.values())
    kth = sorted(q.values(), reverse=True)[k - 1]
    got = {r.StockCode: r.quantity for r in jobs.approx_top_products(spark, sf001, k).collect()}
    assert len(got) == k
    assert all(abs(v - q[c]) <= e and q[c] >= kth - 2 * e for c, v in got.items())
    assert all(c in got for c, v in q.items() if v > kth + 2 * e)


@pytest.mark.parametrize("name", ["monthly_revenue", "top_countries", "country_demand", "continent_demand"])
def test_reports_aggregate_without_windows_or_python(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Python" not in plan and "CartesianProduct" not in plan


def test_monthly_revenue_pushes_the_year_into_the_scan(spark, sf001):
    plan = jobs.monthly_revenue(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "InvoiceDate" in plan.split("PushedFilters")[1].split("]")[0]


def test_chart_exports_hold_the_reports(spark, sf001, scratch):
    summary = {r.report: r.rows for r in jobs.retail_revenue_reports(spark, sf001, out_dir=scratch).collect()}
    for name in jobs.REPORTS:
        report = getattr(jobs, name)(spark, sf001)
        written = spark.read.option("header", True).schema(report.schema).csv(f"{scratch}/{name}")
        assert Counter(rows(written)) == Counter(rows(report))
        assert summary[name] == written.count()


def test_discarded_lines_are_kept_in_quarantine(spark, sf001, scratch):
    jobs.invalid_lines_by_country(spark, sf001, quarantine=f"{scratch}/quarantine")
    kept = spark.read.parquet(f"{scratch}/quarantine").drop("reason")
    assert_same_rows(kept, sf001, "SELECT * FROM retail_lines WHERE Quantity <= 0 OR UnitPrice < 0")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["product_catalog", "sales_value_report", "customer_cohort_retention"])
def test_market_reports_match_their_sql(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, path), path, getattr(retail_market, f"{name.upper()}_SQL"))


def test_revenue_can_be_measured_by_value(spark):
    # Made-up lines of one customer in two countries.
    lines = spark.createDataFrame(
        [(3, 2.0, 7, "France"), (1, 5.0, 7, "Japan"), (-1, 2.0, 7, "Japan")],
        "Quantity long, UnitPrice double, CustomerID long, Country string",
    ).withColumn("InvoiceDate", F.lit("2011-05-02").cast("timestamp_ntz"))
    value = {"measure": "value"}
    assert [r.Revenue for r in retail.monthly_revenue(lines, **value).collect()] == [11.0]
    assert [r.Revenue_per_country for r in retail.top_countries(lines, **value).collect()] == [6.0, 5.0]
    assert [r.Revenue_per_country for r in retail.country_demand(lines, **value).collect()] == [6.0, 5.0]
    assert [r.Revenue_per_continent for r in retail.continent_demand(lines, **value).collect()] == [6.0, 5.0]
    assert {r.Revenue_per_customer for r in retail.top_customers(lines, **value).collect()} == {11.0}
    assert {r.Revenue_per_customer for r in retail.top_customers(lines).collect()} == {7.0}


def test_customer_and_cancellation_laws(spark, odd):
    customers = jobs.customer_recency_frequency_value(spark, odd).collect()
    assert min(r.recency_days for r in customers) == 0
    assert all(r.recency_days >= 0 and 1 <= r.invoices <= r.lines for r in customers)
    months = jobs.cancellation_rate_by_country(spark, odd).collect()
    assert all(0 <= r.cancelled_invoices <= r.invoices for r in months)
    assert all(r.returned_quantity == 0 for r in months if r.cancelled_invoices == 0)
    assert all(abs(r.cancel_share - r.cancelled_invoices / r.invoices) < 1e-12 for r in months)
