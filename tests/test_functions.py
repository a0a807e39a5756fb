"""Column expressions: number parsing, ratios, rounding and address splits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.functions import (
    calendar_date,
    decimal_number,
    round_whole,
    safe_ratio,
    split_chained,
    split_first,
    split_from_right,
    week_start,
    whole_number,
)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"s {type_}")


def test_whole_number_reads_trimmed_digits_only(spark):
    df = one_col(spark, [" 12 ", "12.5", "", None, "-3", "+4", "99999999999999999999", "7 "])
    got = [r[0] for r in df.select(whole_number("s")).collect()]
    assert got == [12, None, None, None, -3, None, None, 7]


def test_decimal_number(spark):
    df = one_col(spark, ["36.7", " 0 ", "", "abc", "NaN", "1e5", ".5", None])
    got = [r[0] for r in df.select(decimal_number("s")).collect()]
    assert got == [36.7, 0.0, None, None, None, None, 0.5, None]


def test_safe_ratio_never_fails(spark):
    df = spark.createDataFrame([(1.0, 0.0), (None, 2.0), (3.0, None), (1.0, 4.0)], "a double, b double")
    got = [r[0] for r in df.select(safe_ratio("a", "b", 100)).collect()]
    assert got == [None, None, None, 25.0]


def test_round_whole_halves_away_from_zero(spark):
    df = one_col(spark, [2.5, -2.5, 2.4, 36.7], "double")
    got = [int(r[0]) for r in df.select(round_whole("s")).collect()]
    assert got == [3, -3, 2, 37]


SPLIT_FIRST = [
    ("1 A ST, TOWN", ("1 A ST", " TOWN")),
    ("1 A ST, APT 2, TOWN", ("1 A ST", " APT 2, TOWN")),
    ("NO COMMA", (None, "NO COMMA")),
    (",TOWN", ("", "TOWN")),
    (None, (None, None)),
]


@pytest.mark.parametrize("text,expected", SPLIT_FIRST)
def test_split_first(spark, text, expected):
    head, tail = split_first("s")
    got = one_col(spark, [text]).select(head, tail).first()
    assert tuple(got) == expected


SPLIT_RIGHT = [
    ("1 A ST, TOWN, TN", ("1 A ST", " TOWN", " TN")),
    ("TOWN, TN", (None, "TOWN", " TN")),
    ("5 ST. JOHN RD, TOWN, TN", (" JOHN RD", " TOWN", " TN")),
    ("P.O. BOX 9, TOWN, TN", (None, None, None)),
    ("A,,TN", ("A", None, "TN")),
    (None, (None, None, None)),
]


@pytest.mark.parametrize("text,expected", SPLIT_RIGHT)
def test_split_from_right(spark, text, expected):
    state, city, street = split_from_right("s", 3)
    got = one_col(spark, [text]).select(street, city, state).first()
    assert tuple(got) == expected


SPLIT_CHAINED = [
    ("1 A ST, TOWN, TN", ("1 A ST", "TOWN", " TN")),
    ("1 A ST,TOWN,TN", ("1 A ST", "OWN", "TN")),
    ("P.O. BOX 9, TOWN, TN", ("P.O. BOX 9", "TOWN", " TN")),
    ("TOWN, TN", ("TOWN", None, "TN")),
    (None, (None, None, None)),
]


@pytest.mark.parametrize("text,expected", SPLIT_CHAINED)
def test_split_chained(spark, text, expected):
    got = one_col(spark, [text]).select(*split_chained("s")).first()
    assert tuple(got) == expected


def test_dates_keep_the_calendar_day(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2021, 1, 7, 23, 59),)], "t timestamp_ntz")
    day, monday = df.select(calendar_date("t"), week_start("t")).first()
    assert day == dt.date(2021, 1, 7)
    assert monday == dt.date(2021, 1, 4)
    sunday = spark.createDataFrame([(dt.datetime(2021, 1, 10),)], "t timestamp_ntz")
    assert sunday.select(week_start("t")).first()[0] == dt.date(2021, 1, 4)


def test_results_do_not_depend_on_ansi_mode(spark):
    df = one_col(spark, ["12.5", "", "x", "9" * 30])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        lenient = [r[0] for r in df.select(whole_number("s"), decimal_number("s")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    strict = [r[0] for r in df.select(whole_number("s"), decimal_number("s")).collect()]
    assert lenient == strict == [None, None, None, None]
    assert df.select(F.lit(1)).count() == 4


def test_splits_can_trim_their_parts(spark):
    df = one_col(spark, ["1  ELM ST , OLDTOWN , TN"])
    assert list(df.select(*split_first("s", trim=True)).first()) == ["1  ELM ST", "OLDTOWN , TN"]
    assert list(df.select(*split_from_right("s", trim=True)).first()) == ["TN", "OLDTOWN", "1  ELM ST"]
    assert list(df.select(*split_chained("s", trim=True)).first()) == ["1  ELM ST", "OLDTOWN", "TN"]
