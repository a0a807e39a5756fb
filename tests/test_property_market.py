"""Property numbers, price index, assessment study and street corrections."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.jobs import housing as jobs
from tablewright.operators.components import connected_components, link_records
from tablewright.plans import property_market
from tablewright.sources.tables import scan_table
from tests.sqlcheck import assert_same_rows, rows


class Groups:
    """Brute force: every node points to a lower one of its group."""

    def __init__(self):
        self.lower = {}

    def lowest(self, node):
        while self.lower.setdefault(node, node) != node:
            node = self.lower[node]
        return node

    def link(self, a, b):
        a, b = sorted((self.lowest(a), self.lowest(b)))
        self.lower[b] = a


def expected_groups(records):
    groups, first = Groups(), {}
    for number, *keys in records:
        groups.lowest(number)
        for key in enumerate(keys):
            if key[1] is not None:
                groups.link(number, first.setdefault(key, number))
    sizes = Counter(groups.lowest(r[0]) for r in records)
    return {(r[0], groups.lowest(r[0]), sizes[groups.lowest(r[0])]) for r in records}


@pytest.mark.parametrize(
    "name, links",
    [
        ("long chain", [(i, i + 1) for i in range(400)]),
        ("shuffled chain", [((i * 37) % 401, ((i + 1) * 37) % 401) for i in range(400)]),
        ("star", [(500, i) for i in range(400)]),
        ("loops and repeats", [(1, 1), (2, 3), (3, 2), (2, 3), (9, 9), (9, 4)]),
        ("random", [tuple(random.Random(i).choices(range(600), k=2)) for i in range(300)]),
    ],
)
def test_components_equal_brute_force(spark, name, links):
    groups = Groups()
    for a, b in links:
        groups.link(a, b)
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert Counter(rows(found)) == Counter((n, groups.lowest(n)) for n in {n for link in links for n in link})


def test_records_link_through_any_key_and_null_links_nothing(spark):
    pick = random.Random(5)
    records = [(i, pick.choice([None, *"abcdefghijklmnop"]), pick.choice([None, *range(40)])) for i in range(60)]
    records += [(100 + i, "hot", 1000 + i) for i in range(200)] + [(400, None, None), (401, None, None)]
    df = spark.createDataFrame(records, "id long, k string, m int")
    found = link_records(df, "id", {"k": F.col("k"), "m": F.col("m")})
    assert Counter(rows(found)) == Counter(expected_groups(records))
    assert link_records(df.limit(0), "id", {"k": F.col("k"), "m": F.col("m")}).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_property_numbers_equal_brute_force(spark, data_root, folder):
    sales = scan_table(spark, f"{data_root}/{folder}", "property_sales")

    def plain(address):
        return " ".join((address or "").lower().split(" ")).strip(" ") or None

    def one_space(address):
        return " ".join(part for part in (plain(address) or "").split(" ") if part) or None

    records = [(r[0], r[1], one_space(r[2])) for r in sales.select("UniqueID", "ParcelID", "PropertyAddress").collect()]
    found = jobs.link_property_records(spark, f"{data_root}/{folder}")
    assert found.columns == ["UniqueID", "property_id", "records"]
    assert Counter(map(tuple, found.collect())) == Counter(expected_groups(records))


SALES = "UniqueID long, ParcelID string, SaleDate timestamp_ntz, SalePrice double"


def test_index_follows_known_prices_and_leaves_out_unlinked_quarters(spark):
    level = {2013: 1.0, 2014: 1.1, 2015: 1.5, 2019: 9.0}
    years = [(2013, 2014), (2013, 2015), (2014, 2015), (2014, 2014)]
    sold = [
        (2 * i + k, f"P{i}", dt.datetime(year, 2, 1 + k), 20_000.0 * (i + 1) * level[year])
        for i, pair in enumerate(years)
        for k, year in enumerate(pair)
    ]
    # Linked with each other only, below the least price, and without a parcel.
    sold += [(90, "X", dt.datetime(2019, 1, 1), 5e4), (91, "X", dt.datetime(2019, 5, 1), 6e4)]
    sold += [(92, "P0", dt.datetime(2013, 6, 1), 1.0), (93, None, dt.datetime(2013, 6, 1), 5e4)]
    index = property_market.repeat_sales_price_index(spark.createDataFrame(sold, SALES))
    assert sorted(rows(index)) == [
        (dt.date(2013, 1, 1), 2, 100.0),
        (dt.date(2014, 1, 1), 2, 110.0),
        (dt.date(2015, 1, 1), 2, 150.0),
    ]
    assert property_market.repeat_sales_price_index(spark.createDataFrame(sold[:1], SALES)).isEmpty()


def test_index_equals_a_direct_least_squares_solution(spark, sf001):
    sales = scan_table(spark, sf001, "property_sales").filter("SalePrice >= 10000 AND ParcelID IS NOT NULL")
    parcels = defaultdict(list)
    for parcel, *sale in sales.select("ParcelID", "SaleDate", "UniqueID", "SalePrice").collect():
        parcels[parcel].append(sale)
    steps = []
    for sold in parcels.values():
        sold.sort()
        dated = [(date.year * 4 + (date.month - 1) // 3, math.log(price)) for date, _, price in sold]
        steps += [(a, b) for a, b in zip(dated, dated[1:]) if a[0] != b[0]]
    quarters = sorted({q for step in steps for q, _ in step})
    design = np.zeros((len(steps), len(quarters)))
    for row, ((a, _), (b, _)) in enumerate(steps):
        design[row, quarters.index(a)], design[row, quarters.index(b)] = -1, 1
    levels, *_ = np.linalg.lstsq(design[:, 1:], np.array([b - a for (_, a), (_, b) in steps]), rcond=None)
    found = sorted(rows(jobs.repeat_sales_price_index(spark, sf001)))
    assert [r[0].year * 4 + r[0].month // 3 for r in found] == quarters
    assert np.allclose([r[2] for r in found], 100 * np.exp([0, *levels]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["assessment_ratio_study", "suggest_address_corrections"])
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    sql = getattr(property_market, f"{name.upper()}_SQL")
    assert assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, sql)


def test_ratios_of_a_small_district(spark):
    day = dt.date(2015, 3, 1)
    sold = [(None, day, 1e5, 8e4), (None, day, 1e5, 1e5), (None, day, 2e5, 2.4e5), ("ONE", day, 3e4, 1e4)]
    sold += [("ONE", day, 5e3, 1e4), ("ONE", day, 3e4, 0.0), ("ONE", day, 3e4, None)]
    cleaned = spark.createDataFrame(sold, "TaxDistrict string, Sale_Date date, SalePrice double, TotalValue double")
    found = {r[0]: r[1:] for r in rows(property_market.assessment_ratio_study(cleaned))}
    assert found[None] == pytest.approx((2015, 3, 1.0, 1.0, 1.05, 40 / 3, 1 / 1.05))
    assert found["ONE"] == pytest.approx((2015, 1, 1 / 3, 1 / 3, 1 / 3, 0, 1))


def test_streets_within_two_edits_equal_brute_force(spark):
    pick = random.Random(3)
    streets = ["".join(pick.choices("ab é", k=pick.randint(1, 5))) for _ in range(60)]
    streets += ["old harbour road north", "old harbour road nort", "ld harbor road north", "5th st", "6th st", "th st"]
    sold = [(f"{i % 90} {s.upper() if i % 2 else s} ,  Town",) for s in streets for i in range(pick.choice([1, 2, 12]))]
    sold += [("no comma",), (", Town",), ("12, Town",), ("a street,",), (None,)]

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    capitals = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter()
    for (address,) in sold:
        if address and "," in address:
            street, city = " ".join(p for p in address.translate(capitals).split(" ") if p).split(",", 1)
            street = street.lstrip("0123456789").strip(" ")
            if street and city.strip(" "):
                counts[street] += 1
    expected = {
        (a, b, edits(a, b), n, m)
        for a, n in counts.items()
        for b, m in counts.items()
        if a != b
        and m >= 5 * n
        and edits(a, b) <= 2
        and [c for c in a if c.isdigit()] == [c for c in b if c.isdigit()]
    }
    found = property_market.suggest_address_corrections(spark.createDataFrame(sold, "PropertyAddress string"))
    assert {r[1:] for r in rows(found)} == expected
    assert found.count() == len(expected) > 20
