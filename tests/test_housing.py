"""Property-sale cleaning against its reference SQL, plus laws and edge cases."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.jobs import housing as jobs
from tablewright.plans import housing
from tablewright.sources.schemas import PROPERTY_SALES
from tests.sqlcheck import assert_same_rows, rows

CASES = {
    name: getattr(housing, f"{name.upper()}_SQL")
    for name in [
        "standardize_sale_date",
        "missing_addresses",
        "address_candidates",
        "fill_addresses",
        "split_property_address",
        "split_owner_address",
        "owner_address_parts",
        "vacancy_counts",
        "normalize_vacancy",
        "dedupe_sales",
        "duplicate_sale_flags",
        "unfilled_addresses",
        "owner_split_disagreements",
        "parcel_sale_history",
        "parcel_resale_gain",
        "sales_by_city_year",
        "land_use_price_summary",
    ]
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, CASES[name])


def test_clean_housing_writes_a_snapshot_matching_the_reference(spark, sf001, scratch):
    cleaned = jobs.clean_housing(spark, sf001, target=f"{scratch}/clean")
    first = assert_same_rows(cleaned, sf001, housing.CLEAN_HOUSING_SQL)
    rerun = jobs.clean_housing(spark, sf001, target=f"{scratch}/clean")
    assert Counter(rows(rerun)) == Counter(first)


def test_snapshot_never_overwrites_its_input(spark, sf001):
    with pytest.raises(ValueError, match="over its input"):
        jobs.clean_housing(spark, sf001, target=f"{sf001}/property_sales.parquet")


def _sale(uid, parcel, address, price=100.0, owner="1 A ST, TOWN, TN", vacant="N"):
    # Made-up sale records for the test.
    return (uid, parcel, "SINGLE FAMILY", address, dt.datetime(2015, 3, 1, 10, 30), price, "REF-1", vacant,
            owner, None, None, None, None, None)


def test_fill_then_dedupe_matches_a_copy_that_lacked_its_address(spark):
    df = spark.createDataFrame([_sale(1, "P", None), _sale(2, "P", "9 OAK, TOWN")], PROPERTY_SALES)
    assert [r.UniqueID for r in housing.clean_rows(df).collect()] == [1]
    assert sorted(r.UniqueID for r in housing.dedupe_sales(df).collect()) == [1, 2]


def test_cleaning_steps_are_idempotent_and_keep_rows(spark, odd):
    sales = jobs._sales(spark, odd)
    n = sales.count()
    filled = housing.fill_addresses(sales)
    assert filled.count() == n
    assert Counter(rows(housing.fill_addresses(filled))) == Counter(rows(filled))
    recoded = housing.normalize_vacancy(sales)
    assert recoded.filter(F.col("SoldAsVacant").isin("Y", "N")).count() == 0
    assert Counter(rows(housing.normalize_vacancy(recoded))) == Counter(rows(recoded))
    deduped = housing.dedupe_sales(sales)
    assert Counter(rows(housing.dedupe_sales(deduped))) == Counter(rows(deduped))
    kept = {r.UniqueID for r in jobs.duplicate_sale_flags(spark, odd).filter("Row_Numb = 1").collect()}
    assert kept == {r.UniqueID for r in deduped.collect()}


def test_vacancy_counts_sum_to_the_non_null_values(spark, odd):
    counts = jobs.vacancy_counts(spark, odd).collect()
    assert [r.n for r in counts] == sorted(r.n for r in counts)
    assert sum(r.n for r in counts) == jobs._sales(spark, odd).filter(F.col("SoldAsVacant").isNotNull()).count()


def test_missing_addresses_are_ordered_by_parcel(spark, odd):
    parcels = [r.ParcelID for r in jobs.missing_addresses(spark, odd).collect()]
    nulls = sum(p is None for p in parcels)
    assert all(p is None for p in parcels[:nulls])
    rest = [p.encode() for p in parcels[nulls:]]
    assert rest == sorted(rest)


def test_approx_quartiles_stay_within_one_percent_of_rank(spark, sf001):
    cleaned = housing.clean_rows(jobs._sales(spark, sf001))
    prices = {}
    for r in cleaned.select(F.trim("Prop_Split_City").alias("city"), "SalePrice").collect():
        if r.SalePrice is not None:
            prices.setdefault(r.city, []).append(r.SalePrice)
    for r in jobs.approx_price_quantiles_by_city(spark, sf001).collect():
        values = sorted(prices[r.city])
        assert r.priced == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = -(-q * len(values) // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1e-9
