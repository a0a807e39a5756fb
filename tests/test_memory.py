"""Queries over many parcels must not gather them in the driver's memory."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.jobs import housing
from tablewright.operators.peers import join_spread, peer_donors
from tablewright.sources.schemas import PROPERTY_SALES

PARCELS = 40_000


@pytest.fixture(scope="module")
def many_parcels(spark, tmp_path_factory):
    """One sale of each of many parcels, and one more without an address of every hundredth."""
    ids = spark.range(PARCELS + PARCELS // 100)
    parcel = F.col("id") % PARCELS
    values = {
        "UniqueID": F.col("id"),
        "ParcelID": F.format_string("parcel %d", parcel),
        "PropertyAddress": F.when(F.col("id") < PARCELS, F.format_string("%d  SOME LONG STREET, TOWN", parcel)),
        "SaleDate": F.lit(dt.datetime(2015, 1, 1)) + F.make_dt_interval(days=(F.col("id") % 900).cast("int")),
        "SalePrice": F.lit(100_000.0) + F.col("id") % 50,
        "LandUse": F.lit("SINGLE FAMILY"),
        "TotalValue": F.lit(90_000.0),
    }
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in PROPERTY_SALES]
    folder = str(tmp_path_factory.mktemp("parcels"))
    ids.select(*columns).write.parquet(f"{folder}/property_sales.parquet")
    return folder


@pytest.fixture
def small_broadcasts(spark):
    """Lets queries fail that broadcast more than 64 MB."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", 64 << 20)
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_copies_of_many_rows_are_not_broadcast(spark, capsys):
    rows = spark.range(10).toDF("k")
    join_spread(rows, spark.range(100_000).toDF("k"), "k", "left").explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_needed_donors_are_only_those_of_keys_with_a_gap(spark):
    rows = spark.createDataFrame([("a", None), ("a", "y"), ("a", "x"), ("b", "z"), ("c", None), (None, None)], "k string, v string")
    assert [tuple(r) for r in peer_donors(rows, "k", "v", needed=True).collect()] == [("a", "x")]


@pytest.mark.parametrize(
    "query",
    [
        "approx_price_quantiles_by_city",
        "assessment_ratio_study",
        "clean_housing",
        "estimate_sale_prices",
        "fill_addresses",
        "land_use_price_summary",
        "sales_by_city_year",
        "unfilled_addresses",
    ],
)
def test_parcels_are_not_broadcast(spark, many_parcels, small_broadcasts, query):
    getattr(housing, query)(spark, many_parcels).write.format("noop").mode("overwrite").save()
