"""Estimated sale prices: accuracy on later sales, and independence from their prices."""

from __future__ import annotations

import datetime as dt
from statistics import median

from pyspark.sql import functions as F

from tablewright.plans.housing import clean_rows
from tablewright.plans.price_estimates import estimate_sale_prices
from tablewright.sources.tables import scan_table

CUT = dt.date(2016, 1, 1)
SALES = "UniqueID long, ParcelID string, LandUse string, Sale_Date date, SalePrice double, TotalValue double"


def test_beats_the_usual_price_of_the_land_use(spark, sf001):
    cleaned = clean_rows(scan_table(spark, sf001, "property_sales")).cache()
    rows = cleaned.select("UniqueID", "LandUse", "Sale_Date", "SalePrice").collect()
    later = {r.UniqueID: r for r in rows if r.Sale_Date >= CUT}
    found = {r.UniqueID: r.estimate for r in estimate_sale_prices(cleaned).collect()}
    assert found.keys() == later.keys() and min(found.values()) > 0
    prices = {}
    for r in rows:
        if r.Sale_Date < CUT and (r.SalePrice or 0) >= 10_000:
            prices.setdefault(r.LandUse, []).append(r.SalePrice)
    everywhere = median(p for some in prices.values() for p in some)
    usual = {use: median(some) for use, some in prices.items()}
    judged = [r for r in later.values() if (r.SalePrice or 0) >= 10_000]
    missed = median(abs(found[r.UniqueID] / r.SalePrice - 1) for r in judged)
    plain = median(abs(usual.get(r.LandUse, everywhere) / r.SalePrice - 1) for r in judged)
    assert missed <= 0.7 * plain

    raised = F.when(F.col("Sale_Date") >= CUT, F.col("SalePrice") * 3 + 1).otherwise(F.col("SalePrice"))
    again = estimate_sale_prices(cleaned.withColumn("SalePrice", raised)).collect()
    assert {r.UniqueID: r.estimate for r in again} == found
    cleaned.unpersist()


def test_takes_the_best_evidence_at_hand(spark):
    before, after = dt.date(2015, 5, 1), dt.date(2016, 5, 1)
    sales = [
        (1, "p", "HOUSE", before, 200_000.0, 100_000.0),
        (2, "q", "LAND", before, 50_000.0, None),
        (3, "r", "LAND", before, 10.0, None),
        (4, "r", "HOUSE", after, None, 70_000.0),  # by value
        (5, "q", None, after, 1.0, 0.0),  # by its own price
        (6, None, "LAND", after, 1.0, None),  # by land use
        (7, "s", "FARM", after, 1.0, None),  # by all prices
    ]
    df = spark.createDataFrame(sales, SALES)
    found = {r.UniqueID: r.estimate for r in estimate_sale_prices(df).collect()}
    assert found == {4: 140_000, 5: 50_000, 6: 50_000, 7: 50_000}
    assert estimate_sale_prices(df.filter("UniqueID > 2")).collect() == []
