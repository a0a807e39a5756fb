"""Reusable operators: edge cases, laws and empty inputs."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators import (
    approx_distinct,
    approx_quantiles,
    cast_numeric,
    dedupe_keep_first,
    drop_columns,
    fill_from_peers,
    group_max,
    map_categories,
    median_from_counts,
    number_in_order,
    number_rows,
    partition_totals,
    peer_pairs,
    prior_total,
    recode_values,
    running_sum_in_order,
    running_total,
    running_total_over_pairs,
    sort_rows,
    sort_spread,
    top_k,
    top_totals,
    update_columns,
    value_counts,
)


def day(n: int) -> dt.datetime:
    return dt.datetime(2021, 1, n)


@pytest.mark.parametrize("pre_aggregate", [True, False])
def test_running_total_ties_share_a_value(spark, pre_aggregate):
    df = spark.createDataFrame(
        [("X", day(1), None), ("X", day(2), 5), ("X", day(2), 7), ("X", day(3), None)],
        "k string, d timestamp_ntz, v bigint",
    )
    out = running_total(df, ["k"], "d", {"r": "v"}, pre_aggregate=pre_aggregate)
    got = sorted((r.d, r.v, r.r) for r in out.collect())
    assert [r for _, _, r in got] == [None, 12, 12, 12]


def test_prior_total_is_a_subtraction(spark):
    df = spark.createDataFrame(
        [("X", day(1), None), ("X", day(2), 5), ("X", day(3), None), ("X", day(4), 7)],
        "k string, d timestamp_ntz, v bigint",
    )
    out = running_total(df, ["k"], "d", {"r": "v"}).withColumn("p", prior_total("r", "v"))
    got = sorted((r.d, r.r, r.p) for r in out.collect())
    assert [(r, p) for _, r, p in got] == [(None, None), (5, 0), (5, None), (12, 5)]


def test_running_total_over_pairs_equals_the_window_over_built_pairs(spark):
    left = spark.createDataFrame(
        [("X", day(1), 1.0), ("X", day(1), 1.0), ("X", day(2), None), ("Y", day(1), 4.0), ("Z", day(1), 9.0)],
        "k string, d timestamp_ntz, a double",
    )
    right = spark.createDataFrame(
        [("X", day(1), 10), ("X", day(2), 3), ("X", day(2), None), ("X", day(3), 8), ("Y", day(1), None)],
        "k string, d timestamp_ntz, b bigint",
    )
    totals = running_total_over_pairs(left, right, ["k"], "d", {"ra": "a"}, {"rb": "b"})
    got = {(r.k, r.d): (r.ra, r.rb) for r in totals.collect()}
    pairs = left.join(right, ["k", "d"])
    brute = running_total(pairs, ["k"], "d", {"ra": "a", "rb": "b"}, pre_aggregate=False)
    expected = {(r.k, r.d): (r.ra, r.rb) for r in brute.collect()}
    assert got == expected
    assert got[("X", day(1))] == (2.0, 20)
    assert got[("Y", day(1))] == (4.0, None)


def test_fill_from_peers_takes_the_smallest_donor(spark):
    df = spark.createDataFrame(
        [(1, "P", None), (2, "P", "B"), (3, "P", "A"), (4, "Q", None), (5, None, None), (6, None, "Z"), (7, "P", "")],
        "id int, key string, val string",
    )
    out = fill_from_peers(df, "key", "val")
    assert out.columns == df.columns
    got = {r.id: r.val for r in out.collect()}
    assert got == {1: "", 2: "B", 3: "A", 4: None, 5: None, 6: "Z", 7: ""}
    again = fill_from_peers(out, "key", "val")
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, out.collect()))


def test_peer_pairs_lists_every_other_row_of_the_key(spark):
    df = spark.createDataFrame(
        [(1, "P", None), (2, "P", "B"), (3, "P", None), (4, None, None)], "id int, key string, val string"
    )
    got = Counter(tuple(r) for r in peer_pairs(df, "key", "id", "val").collect())
    assert got == Counter({(None, "P", "P", "B"): 2, (None, "P", "P", None): 2})


@pytest.mark.parametrize("piece_rows", [1, 3, 10_000])
def test_peer_pairs_match_brute_force_pairs(spark, piece_rows):
    # Made-up rows: key "hot" holds most rows, several lack a value, one key is NULL.
    rows = [(i, "hot", None if i % 4 == 0 else ["A", "B"][i % 2]) for i in range(40)]
    rows += [(100, "x", None), (101, "x", None), (102, "y", "C"), (103, "y", None), (104, None, None), (105, "z", "D")]
    df = spark.createDataFrame(rows, "id int, key string, val string")
    expected = Counter(
        (a[2], a[1], b[1], b[2])
        for a in rows
        for b in rows
        if a[2] is None and a[1] is not None and a[1] == b[1] and a[0] != b[0]
    )
    got = Counter(tuple(r) for r in peer_pairs(df, "key", "id", "val", piece_rows=piece_rows).collect())
    assert got == expected


def test_dedupe_keeps_the_smallest_id_and_treats_null_as_equal(spark):
    df = spark.createDataFrame(
        [(3, None, "x"), (1, None, "x"), (2, "a", "x"), (5, "a", "y")], "id int, a string, b string"
    )
    kept = dedupe_keep_first(df, ["a", "b"], ["id"])
    assert sorted(r.id for r in kept.collect()) == [1, 2, 5]
    assert Counter(map(tuple, dedupe_keep_first(kept, ["a", "b"], ["id"]).collect())) == Counter(map(tuple, kept.collect()))
    flags = {r.id: r.n for r in number_rows(df, ["a", "b"], ["id"], "n").collect()}
    assert flags == {1: 1, 3: 2, 2: 1, 5: 1}


@pytest.mark.parametrize("partitions", [1, 3, 8, 17])
def test_number_in_order_matches_a_plain_window(spark, partitions):
    # Made-up rows: one key holds most of them, some keys are NULL, days tie.
    rows = []
    for i in range(1200):
        if i % 5 < 3:
            key = ("hot", 7)
        else:
            key = ([None, "a", "b", f"k{i % 40}"][i % 4], [None, 1, 2][i % 3])
        rows.append((*key, (i * 7919) % 23, i, float(i)))
    df = spark.createDataFrame(rows, "k string, k2 int, d int, id long, v double")
    got = number_in_order(
        df, ["k", "k2"], ["d", "id"], "n", {"pd": "d", "pv": "v"}, partitions=partitions
    )
    w = Window.partitionBy("k", "k2").orderBy("d", "id")
    expected = df.select(
        "*", F.row_number().over(w).alias("n"), F.lag("d").over(w).alias("pd"), F.lag("v").over(w).alias("pv")
    )
    assert got.columns == expected.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_number_in_order_on_empty_input(spark):
    df = spark.createDataFrame([], "k string, id long")
    assert number_in_order(df, ["k"], ["id"], "n", {"prev": "id"}).collect() == []


def test_value_counts_reports_zero_for_null(spark):
    df = spark.createDataFrame([("Y",), ("Yes",), ("Yes",), (None,), (None,)], "v string")
    got = [tuple(r) for r in value_counts(df, "v").collect()]
    assert got[0] == (None, 0)
    assert dict(got) == {None: 0, "Y": 1, "Yes": 2}


def test_recode_and_categories(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("y",), (None,), ("Yes",)], "v string")
    recoded = [r.v for r in recode_values(df, "v", {"Y": "Yes", "N": "No"}).collect()]
    assert recoded == ["Yes", "No", "y", None, "Yes"]
    countries = spark.createDataFrame([("EIRE",), ("RSA",), ("Unspecified",), (None,), ("EIRE ",)], "c string")
    mapped = [r.g for r in map_categories(countries, "c", "g", {"Europe": ["EIRE"], "Africa": ["RSA"]}).collect()]
    assert mapped == ["Europe", "Africa", None, None, None]


def test_partition_totals_carry_repeats_the_group_total(spark):
    df = spark.createDataFrame(
        [(7, "France", 10.0), (7, "Spain", 5.0), (8, "Spain", 1.0)], "c int, country string, price double"
    )
    out = partition_totals(df, ["c"], {"rev": "price"}, carry=["country"])
    assert sorted(tuple(r) for r in out.collect()) == [(7, "France", 15.0), (7, "Spain", 15.0), (8, "Spain", 1.0)]


def test_group_max_compares_text_as_text(spark):
    df = spark.createDataFrame([("X", "999"), ("X", "1000"), ("X", None)], "k string, v string")
    assert group_max(df, ["k"], {"m": "v"}).first().m == "999"


def test_sort_top_k_and_column_changes(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "n int, s string")
    assert [r.n for r in sort_rows(df, 2).collect()] == [3, 2, 1]
    assert [r.n for r in sort_rows(df, -1).collect()] == [3, 2, 1]
    assert [r.n for r in top_k(df, 2, F.col("n").desc()).collect()] == [3, 2]
    assert update_columns(df, {"n": F.col("n") * 2}).dtypes == df.dtypes
    with pytest.raises(ValueError):
        drop_columns(df, "missing")


def test_sketches_stay_within_their_bounds(spark):
    rows = [(g, i % (50 if g == "a" else 7), float(i)) for g in ("a", "b") for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, c int, x double")
    est = {r.g: (r.d, r.lines) for r in approx_distinct(df, ["g"], "c", out="d").collect()}
    assert abs(est["a"][0] - 50) <= 2.5 and abs(est["b"][0] - 7) <= 0.35
    assert est["a"][1] == 2000
    q = approx_quantiles(df, ["g"], "x", [0.5], ["p50"]).collect()
    for r in q:
        assert abs(r.p50 - 1000) <= 0.01 * 2000
    top = top_totals(df, "c", "x", 3, "total").collect()
    assert len(top) == 3


def test_operators_keep_schema_on_empty_input(spark):
    empty = spark.createDataFrame([], "id int, key string, val string, d timestamp_ntz, v bigint")
    assert fill_from_peers(empty, "key", "val").columns == empty.columns
    assert dedupe_keep_first(empty, ["key"], ["id"]).count() == 0
    assert running_total(empty, ["key"], "d", {"r": "v"}).columns == [*empty.columns, "r"]
    assert value_counts(empty, "key").count() == 0


def test_cast_numeric_lenient_and_strict(spark):
    df = spark.createDataFrame([("12",), (" 7 ",), ("",), ("x",), (None,), ("3.5",)], "t string")
    got = [r.t for r in cast_numeric(df, {"t": "bigint"}).collect()]
    assert got == [12, 7, None, None, None, None]
    assert dict(cast_numeric(df, {"t": "double"}).dtypes)["t"] == "double"
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception, match="is not a bigint"):
                cast_numeric(df, {"t": "bigint"}, strict=True).collect()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    fine = spark.createDataFrame([("12",), (None,)], "t string")
    assert [r.t for r in cast_numeric(fine, {"t": "bigint"}, strict=True).collect()] == [12, None]
    with pytest.raises(ValueError):
        cast_numeric(df, {"nope": "bigint"})


def test_running_sum_in_order_matches_a_plain_window(spark):
    # Made-up rows: one hot key, NULL keys, weights with repeats and zeros.
    rows = [("hot" if i % 3 else [None, "a", "b"][i % 9 // 3], i, (i * 37) % 11) for i in range(900)]
    df = spark.createDataFrame(rows, "k string, id long, w long")
    got = running_sum_in_order(df, ["k"], ["id"], "w", "total", partitions=7)
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    expected = df.select("*", F.sum("w").over(w).alias("total"))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))


def test_median_from_counts_matches_a_brute_force_median(spark):
    # Made-up values: odd and even group sizes, repeated values, a NULL key,
    # a one-value group and a hot group with many distinct values.
    values = {"hot": [float((i * 7919) % 501) for i in range(1001)], "even": [1.0, 2.0, 2.0, 10.0]}
    values[None] = [5.0, 5.0, 7.0]
    values["single"] = [3.5]
    values["pair"] = [1.0, 4.0]
    rows = [(k, v) for k, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, v double")
    counts = df.groupBy("k", "v").agg(F.count(F.lit(1)).alias("c"))
    got = {r.k: r.median for r in median_from_counts(counts, ["k"], "v", "c").collect()}
    assert got == {k: statistics.median(vs) for k, vs in values.items()}


def test_sort_spread_orders_every_row_and_spreads_copies(spark):
    # Made-up rows: a run of 6000 identical copies, NULL keys and ties on the key.
    rows = [("hot", 1, None)] * 6000 + [(None, i % 3, float(i)) for i in range(20)] + [("b", 2, 1.5), ("a", 9, None)]
    df = spark.createDataFrame(rows, "k string, n int, v double")
    out = sort_spread(
        df, ["k", "n"], F.col("k").asc_nulls_first(), F.col("n").desc()
    )
    got = [tuple(r) for r in out.collect()]
    assert Counter(got) == Counter(rows)
    keys = [(r[0] is not None, r[0] or "", -r[1]) for r in got]
    assert keys == sorted(keys)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the rows are few here
    try:
        sizes = [len(p) for p in sort_spread(df, ["k", "n"]).rdd.glom().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < len(rows) / 2


def test_sort_spread_keeps_ties_and_negative_zero(spark):
    zero = spark.createDataFrame([(-0.0,), (1.0,)], "k double")
    assert str(sort_spread(zero, ["k"]).first().k) == "-0.0"
    df = spark.createDataFrame([(3,), (None,), (1,), (1,)], "k int")
    assert [r.k for r in sort_spread(df, ["k"]).collect()] == [None, 1, 1, 3]
