"""The thin relational operators on small rows: nulls, repeats and clashing names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.operators import relational as op
from tests.sqlcheck import rows


@pytest.fixture(scope="module")
def people(spark):
    data = [(1, "Ann 100%", 5), (2, None, None), (2, "hannah", 7), (3, "Bob", None), (3, "Bob", None)]
    return spark.createDataFrame(data, "id int, name string, n int")


def test_project_and_named_step_chain(people):
    doubled = op.project(people, "*", (F.col("n") * 2).alias("twice"))
    assert doubled.columns == ["id", "name", "n", "twice"]
    renamed = op.named_step(op.project(doubled, "id", "twice"), ["who", "amount"])
    assert sorted(rows(renamed.filter("amount > 0"))) == [(1, 10), (2, 14)]
    with pytest.raises(ValueError, match="expected 2 names"):
        op.named_step(renamed, ["one"])


def test_filters_drop_nulls_and_take_wildcards_as_text(people):
    assert rows(op.filter_null(people, "name")) == [(2, None, None)]
    assert op.filter_null(people, "n", is_null=False).count() == 2
    assert [r[0] for r in rows(op.filter_contains(people, "name", "ANN"))] == [1, 2]
    assert [r[0] for r in rows(op.filter_contains(people, "name", "ann", ignore_case=False))] == [2]
    assert [r[0] for r in rows(op.filter_contains(people, "name", "%"))] == [1]
    assert rows(op.filter_rows(people, F.col("n") >= 5, F.col("id") != 1)) == [(2, "hannah", 7)]
    assert op.filter_rows(people).count() == 5


def test_added_columns_are_typed_and_null(people):
    added = op.add_columns(people, {"day": "date", "total": "bigint"})
    assert dict(added.dtypes) == dict(people.dtypes) | {"day": "date", "total": "bigint"}
    assert added.filter("day IS NULL AND total IS NULL").count() == 5


def test_join_repeats_rows_drops_clashes_and_never_matches_null(spark, people):
    other = spark.createDataFrame([(3, "x", 1.5), (3, "y", 2.5), (None, "z", 0.0)], "id int, name string, rate double")
    joined = op.join_on_keys(people, other, ["id"])
    assert joined.columns == ["id", "name", "n", "rate"]
    assert sorted(rows(joined)) == [(3, "Bob", None, 1.5)] * 2 + [(3, "Bob", None, 2.5)] * 2


def test_sums_and_distinct_rows_treat_null_as_one_group(people):
    assert sorted(rows(op.group_sum(people, ["id"], {"total": "n"}))) == [(1, 5), (2, 7), (3, None)]
    assert op.distinct_rows(people).count() == 4
    assert sorted(rows(op.distinct_rows(people, "n")), key=str) == [(5,), (7,), (None,)]
