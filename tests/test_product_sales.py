"""Products bought together, price history and forecast."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablewright.jobs import retail as jobs
from tablewright.plans import product_sales
from tablewright.sources.schemas import RETAIL_LINES
from tablewright.sources.tables import scan_table
from tests.sqlcheck import assert_same_rows, rows


def line(code, day, price, country="France", invoice="1", quantity=1):
    return (invoice, code, None, quantity, dt.datetime(2011, 1, 1) + dt.timedelta(days=day), price, 1, country)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["products_bought_together", "product_price_history", "revenue_forecast"])
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    sql = getattr(product_sales, f"{name.upper()}_SQL")
    assert assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, sql)


def test_a_large_invoice_is_paired_in_blocks(spark):
    pick = random.Random(1)
    baskets = {"huge": {f"p{i}" for i in range(150)}, "one": {"p1"}, "two": {"p1", "p2"}}
    baskets |= {str(i): {f"p{pick.randrange(30)}" for _ in range(5)} for i in range(20)}
    df = spark.createDataFrame([(i, p) for i, some in baskets.items() for p in some], "InvoiceNo string, StockCode string")
    expected = Counter(pair for some in baskets.values() for pair in combinations(sorted(some), 2))
    assert Counter(rows(product_sales.basket_pairs(df, at_once=10))) == expected
    # No task pairs all of the huge invoice's products: one of a block meets two, any other.
    plan = product_sales.basket_pairs(df, at_once=10)._jdf.queryExecution().toString()
    assert "one" in plan and "two" in plan
    tasks = product_sales.basket_pairs(df, at_once=10).groupBy(F.spark_partition_id()).count()
    assert max(n for _, n in rows(tasks)) < expected.total() / 10


def test_a_task_meets_few_different_pairs_however_many_invoices(spark):
    pick = random.Random(2)
    bought = [(str(i), f"p{p}") for i in range(1000) for p in pick.sample(range(60), 10)]
    bought += [(None, "p1"), (None, "p2")]
    df = spark.createDataFrame(bought, "InvoiceNo string, StockCode string")
    pairs = product_sales.basket_pairs(df, at_once=10).withColumn("task", F.spark_partition_id())
    assert pairs.count() == 1000 * 45
    different = [n for _, n in rows(pairs.distinct().groupBy("task").count())]
    assert max(different) < 60 * 59 / 2 / 4
    assert product_sales.basket_pairs(df.limit(0)).isEmpty()


def test_lines_are_dealt_before_repeats_are_looked_for(spark):
    sold = spark.createDataFrame([("1", "a"), ("1", "a"), (None, "a"), (None, "a"), ("1", None)], "i string, p string")
    found = product_sales.sold_once(sold, "i", "p")
    assert Counter(rows(found)) == Counter([("1", "a"), (None, "a"), ("1", None)])
    plan = product_sales.sold_once(sold, "i", "p")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange"), plan


def test_pairs_are_counted_by_number(spark):
    some = [("1", "b"), ("1", "a"), ("1", "é"), ("2", "a"), ("2", "b"), ("2", None), (None, "a"), (None, "B")]
    baskets = spark.createDataFrame(some, "InvoiceNo string, StockCode string")
    products = product_sales.numbered_products(baskets)
    assert sorted(rows(products.select("number", "StockCode", "n"))) == [(1, "B", 1), (2, "a", 3), (3, "b", 2), (4, "é", 1)]
    met = product_sales.pairs_met(baskets, products)
    assert dict(met.dtypes) == {"a": "int", "b": "int", "invoices": "bigint"}
    assert sorted(rows(met)) == [(2, 3, 2), (2, 4, 1), (3, 4, 1)]


def test_lift_of_a_small_shop(spark):
    sold = [line("a", 0, 1.0), line("a", 0, 1.0), line("b", 0, 0.0), line("a", 0, 1.0, invoice="2")]
    sold += [line("c", 0, 1.0, invoice="3"), line("b", 0, 1.0, invoice="2", quantity=-1)]
    found = product_sales.products_bought_together(spark.createDataFrame(sold, RETAIL_LINES))
    assert rows(found) == [("a", "b", 1, 2, 1, 0.5, 1.0, 1.5)]


def test_price_runs_ties_and_days_without_lines(spark):
    prices = {0: [2.0, 2.0, 3.0], 1: [3.0, 2.0], 5: [2.0], 6: [4.0], 9: [2.0, 9.0, 9.0, 2.0, 1.0]}
    sold = [line("a", day, price) for day, some in prices.items() for price in some]
    sold += [line("a", 3, 0.0), line("a", 3, 7.0, quantity=0), line("b", 2, 1.0)]
    found = sorted(rows(product_sales.product_price_history(spark.createDataFrame(sold, RETAIL_LINES))))
    day = [dt.date(2011, 1, 1 + i) for i in range(12)]
    assert found == [
        ("a", day[0], day[5], 2.0, 6, 2),
        ("a", day[6], day[8], 4.0, 1, 0),
        ("a", day[9], None, 2.0, 5, 3),
        ("b", day[2], None, 1.0, 1, 0),
    ]


def test_a_straight_line_is_continued(spark):
    sold = [line("a", day, 100.0 + day) for day in range(365)] + [line("a", 0, 5.0, country=None)]
    found = {r[:2]: r[2:] for r in rows(product_sales.revenue_forecast(spark.createDataFrame(sold, RETAIL_LINES)))}
    assert len(found) == 24
    january = sum(100 + day for day in range(365, 396))
    assert found["France", dt.date(2012, 1, 1)] == pytest.approx((january, sum(100 + d for d in range(31))))
    assert found[None, dt.date(2012, 1, 1)][1] == 5.0
    assert found[None, dt.date(2012, 2, 1)][1] == 0.0
    one_day = spark.createDataFrame(sold[:1], RETAIL_LINES)
    assert product_sales.revenue_forecast(one_day).isEmpty()


def test_country_forecasts_add_up_to_the_joint_one(spark, odd):
    lines = scan_table(spark, odd, "retail_lines")
    months = product_sales.revenue_forecast(lines).groupBy("forecast_month").agg(F.sum("forecast"), F.sum("last_revenue"))
    joint = product_sales.revenue_forecast(lines.withColumn("Country", F.lit("all"))).drop("Country")
    expected = {r[0]: r[1:] for r in rows(joint)}
    assert {r[0]: pytest.approx(r[1:]) for r in rows(months)} == expected


def test_large_amounts_of_invalid_lines_are_added_up(spark, scratch):
    lines = [line("B", 0, -1e12), line("B", 1, -0.25), line("B", 1, 3.0)]
    spark.createDataFrame(lines, RETAIL_LINES).write.parquet(f"{scratch}/retail_lines.parquet")
    found = jobs.invalid_lines_by_country(spark, scratch, f"{scratch}/set_aside")
    assert rows(found) == [("France", "negative price", 2, 2, -1e12)]
    assert found.first().price_sum == -1_000_000_000_000.25
