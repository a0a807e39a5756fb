"""Likely prices of properties, from what sold earlier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.peers import join_spread

# Lower prices are transfers within a family or corrections, not sales on the market.
LEAST_MARKET_PRICE = 10_000


def middle(value: str | Column) -> Column:
    """A median in bounded memory, however many rows a group has."""
    return F.percentile_approx(value, 0.5, 10_000)


def at_latest_level(sales: DataFrame) -> DataFrame:
    """Add ``price``: each SalePrice raised or lowered as the market moved up to the latest year."""
    years = sales.groupBy(F.year("Sale_Date").alias("year")).agg(middle("SalePrice").alias("usual"))
    latest = years.select(F.max_by("usual", "year")).scalar()
    level = years.select("year", (latest / F.col("usual")).alias("level"))  # one row a year
    dated = sales.withColumn("year", F.year("Sale_Date"))
    return join_spread(dated, level, "year").withColumn("price", F.col("SalePrice") * F.col("level"))


def estimate_sale_prices(cleaned: DataFrame, cut: dt.date = dt.date(2016, 1, 1)) -> DataFrame:
    """What each property sold from ``cut`` on should cost, judged by market sales before it.

    The best evidence at hand decides: the property's assessed value times the usual ratio
    of price to value, else its own earlier prices, else prices of the same land use, else
    all prices. Earlier prices are first brought to the level of the last year before the cut.
    Without any market sale before the cut there are no estimates.
    """
    is_earlier = F.coalesce(F.col("Sale_Date") < F.lit(cut), F.lit(False))
    market = at_latest_level(cleaned.filter(is_earlier & (F.col("SalePrice") >= LEAST_MARKET_PRICE)))
    value = F.when(F.col("TotalValue") > 0, F.col("TotalValue"))
    overall = market.select(
        F.struct(middle("price").alias("price"), middle(F.col("price") / value).alias("ratio"))
    ).scalar()
    of_parcel = market.groupBy("ParcelID").agg(middle("price").alias("own_price"))
    of_use = market.groupBy("LandUse").agg(middle("price").alias("use_price"))
    later = cleaned.filter(~is_earlier).select("UniqueID", "SalePrice", "ParcelID", "LandUse", value.alias("value"))
    known = join_spread(later.join(of_parcel, "ParcelID", "left"), of_use, "LandUse", "left")
    estimate = F.coalesce(F.col("value") * overall["ratio"], "own_price", "use_price", overall["price"])
    return known.select("UniqueID", "SalePrice", estimate.alias("estimate")).filter("estimate IS NOT NULL")
