"""Compare a Spark result with DuckDB running the library's reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["death_panel", "vaccination_panel", "property_sales", "retail_lines"]


def norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(df, data_dir: str, sql: str) -> list[tuple]:
    got, expected = rows(df), duck(data_dir, sql)
    g, e = Counter(got), Counter(expected)
    assert g == e, (
        f"{len(got)} vs {len(expected)} rows; only spark: {list((g - e).items())[:3]}; "
        f"only duckdb: {list((e - g).items())[:3]}"
    )
    return got
