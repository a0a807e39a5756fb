"""Properties over generated inputs: idempotence, brute-force agreement and
independence from input partitioning."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.operators import (
    dedupe_keep_first,
    fill_from_peers,
    median_from_counts,
    number_in_order,
    peer_pairs,
    recode_values,
    running_total,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up rows: few keys so groups repeat, NULL keys and values allowed.
keys = st.sampled_from([None, "a", "b", "c"])
values = st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))
row_lists = st.lists(st.tuples(keys, values, st.integers(0, 5)), min_size=0, max_size=40)
partition_counts = st.integers(1, 6)


def frame(spark, rows, parts):
    with_ids = [(i, k, v, d) for i, (k, v, d) in enumerate(rows)]
    return spark.createDataFrame(with_ids, "id long, k string, v string, d int").repartition(parts)


def bag(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@SETTINGS
@given(rows=row_lists, parts=partition_counts)
def test_fill_recode_and_dedupe_are_idempotent(spark, rows, parts):
    df = frame(spark, rows, parts)
    filled = fill_from_peers(df, "k", "v")
    assert bag(fill_from_peers(filled, "k", "v")) == bag(filled)
    recoded = recode_values(df, "v", {"x": "y"})
    assert bag(recode_values(recoded, "v", {"x": "y"})) == bag(recoded)
    kept = dedupe_keep_first(df, ["k", "v"], ["id"])
    assert bag(dedupe_keep_first(kept, ["k", "v"], ["id"])) == bag(kept)


@SETTINGS
@given(rows=row_lists, parts=partition_counts, ranges=st.integers(1, 5))
def test_number_in_order_matches_brute_force(spark, rows, parts, ranges):
    df = frame(spark, rows, parts)
    got = number_in_order(
        df, ["k"], ["d", "id"], "n", {"prev_id": "id"}, partitions=ranges
    )
    groups = defaultdict(list)
    for i, (k, _, d) in enumerate(rows):
        groups[k].append((d, i))
    expected = {}
    for members in groups.values():
        members.sort()
        for position, (_, i) in enumerate(members):
            expected[i] = (position + 1, members[position - 1][1] if position else None)
    assert {r.id: (r.n, r.prev_id) for r in got.collect()} == expected


@SETTINGS
@given(
    data=st.lists(st.tuples(keys, st.integers(-20, 20)), min_size=0, max_size=60),
)
def test_median_from_counts_matches_brute_force(spark, data):
    df = spark.createDataFrame([(k, float(v)) for k, v in data], "k string, v double")
    counts = df.groupBy("k", "v").count()
    got = {r.k: r.median for r in median_from_counts(counts, ["k"], "v", "count").collect()}
    groups = defaultdict(list)
    for k, v in data:
        groups[k].append(float(v))
    assert got == {k: statistics.median(vs) for k, vs in groups.items()}


@SETTINGS
@given(rows=row_lists, parts=partition_counts, other=partition_counts)
def test_results_do_not_depend_on_input_partitioning(spark, rows, parts, other):
    a, b = frame(spark, rows, parts), frame(spark, rows, other)
    assert bag(running_total(a, ["k"], "d", {"t": "d"})) == bag(running_total(b, ["k"], "d", {"t": "d"}))
    assert bag(peer_pairs(a, "k", "id", "v", piece_rows=3)) == bag(peer_pairs(b, "k", "id", "v", piece_rows=3))
    assert bag(fill_from_peers(a, "k", "v")) == bag(fill_from_peers(b, "k", "v"))
