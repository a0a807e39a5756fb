"""Thin relational operators: projections, filters, column changes, joins,
grouped maxima and sums, distinct values, sorts and top-k.

All are lazy ``DataFrame -> DataFrame`` functions that take column names, so
Catalyst sees one declarative plan: filters reach the parquet reader, unused
columns are pruned and consecutive projections collapse.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import strict_cast
from tablewright.functions.text import contains_ignore_case

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project(df: DataFrame, *exprs: ColumnLike) -> DataFrame:
    """Pick, alias and derive columns; ``'*'`` keeps every input column."""
    return df.select(*exprs)


def named_step(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rename a result's columns by position so later steps can refer to them."""
    if len(columns) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(columns)}")
    return df.toDF(*columns)


def filter_null(df: DataFrame, col: str, is_null: bool = True) -> DataFrame:
    """Keep rows where ``col`` is NULL (or, with ``is_null=False``, is not)."""
    c = F.col(col)
    return df.filter(c.isNull() if is_null else c.isNotNull())


def filter_contains(df: DataFrame, col: str, needle: str, ignore_case: bool = True) -> DataFrame:
    """Keep rows whose ``col`` contains ``needle`` as plain text.

    The case-sensitive form is pushed into the parquet reader; the
    case-insensitive form is evaluated after the scan.
    """
    cond = contains_ignore_case(col, needle) if ignore_case else F.col(col).contains(needle)
    return df.filter(cond)


def filter_rows(df: DataFrame, *predicates: Column) -> DataFrame:
    """Conjunction of predicates; a NULL comparison fails the row."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return df.filter(cond)


def add_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Append typed, all-NULL columns."""
    return df.withColumns({name: F.lit(None).cast(t) for name, t in types.items()})


def update_columns(df: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    """Set several columns at once, each converted to its current type.

    Every expression sees the row as it was before the update.
    """
    types = dict(df.dtypes)
    missing = [n for n in assignments if n not in types]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.withColumns({n: e.cast(types[n]) for n, e in assignments.items()})


def cast_numeric(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Convert text columns to numbers in place, e.g. ``{"total_deaths": "bigint"}``.

    Surrounding blanks are ignored.  A value that is not a number of the
    target type becomes NULL, or with ``strict=True`` fails the job whatever
    the ANSI setting, so a bad export can be stopped instead of silently
    thinned.
    """
    missing = [n for n in types if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    if strict:
        return df.withColumns({c: strict_cast(c, t) for c, t in types.items()})
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns; unknown names are an error rather than ignored."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*cols)


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace the listed values of ``col``; other values and NULL stay."""
    expr = F.col(col)
    for old, new in mapping.items():
        expr = F.when(F.col(col) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(col, expr)


def category_of(src: ColumnLike, groups: Mapping[str, Iterable[str]]) -> Column:
    """Many-to-one lookup expression: the group whose members contain ``src``.

    Unmatched values and NULL give NULL.  Catalyst turns each member list into
    a hash-set test.
    """
    s = _col(src)
    expr = None
    for group, members in groups.items():
        cond = s.isin(list(members))
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr if expr is not None else F.lit(None).cast("string")


def map_categories(df: DataFrame, src: str, dst: str, groups: Mapping[str, Iterable[str]]) -> DataFrame:
    """Set ``dst`` from a many-to-one map of ``src`` values.

    Rows whose ``src`` is unmatched keep their current ``dst`` (NULL when the
    column is new).
    """
    lookup = category_of(src, groups)
    current = F.col(dst) if dst in df.columns else F.lit(None).cast("string")
    return df.withColumn(dst, F.coalesce(lookup, current))


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on named keys; the right side's other clashing columns are dropped.

    NULL keys never match.  Repeated keys multiply rows.  No broadcast hint is
    given: adaptive execution broadcasts a side only once its runtime size is
    known to be small.
    """
    clash = [c for c in right.columns if c in left.columns and c not in keys]
    return left.join(right.drop(*clash), list(keys), how)


def group_max(df: DataFrame, keys: Sequence[str], exprs: Mapping[str, ColumnLike]) -> DataFrame:
    """Independent maxima per group; text compares as text."""
    return df.groupBy(*keys).agg(*[F.max(_col(e)).alias(n) for n, e in exprs.items()])


def group_sum(df: DataFrame, keys: Sequence[str], exprs: Mapping[str, ColumnLike]) -> DataFrame:
    """Sums per group that skip NULL; an all-NULL group gives NULL."""
    return df.groupBy(*keys).agg(*[F.sum(_col(e)).alias(n) for n, e in exprs.items()])


def value_counts(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """Frequency of each value, rarest first.

    It counts the column itself, so the NULL group reports 0.
    """
    return df.groupBy(col).agg(F.count(F.col(col)).alias(out)).orderBy(F.col(out).asc())


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct values or tuples; NULL is one value."""
    return (df.select(*cols) if cols else df).distinct()


def _sort_key(df: DataFrame, key: ColumnLike | int) -> Column:
    if isinstance(key, int):
        if not 1 <= abs(key) <= len(df.columns):
            raise ValueError(f"no column at position {key}")
        name = df.columns[abs(key) - 1]
        return F.col(name).asc_nulls_first() if key > 0 else F.col(name).desc_nulls_last()
    return _col(key)


def sort_rows(df: DataFrame, *keys: ColumnLike | int) -> DataFrame:
    """Sort by names, expressions or 1-based positions (negative = descending)."""
    return df.orderBy(*[_sort_key(df, k) for k in keys])


def sort_spread(df: DataFrame, columns: Sequence[str], *order: Column) -> DataFrame:
    """Sort a whole table by ``columns`` without any sort key landing whole in one task.

    ``order`` gives the sort expressions over ``columns`` (default: each
    ascending, NULL first).  A range-partitioned sort keeps rows with equal
    sort keys together, so a key shared by a third of the rows (NULL, a busy
    parcel, a run of copies) would be sorted by a single task.  A row id as last
    sort key tells such rows apart, so range bounds can fall between them.  Ties
    keep no particular order, as with ``orderBy``.
    """
    keys = list(order) or [F.col(c).asc_nulls_first() for c in columns]
    return df.withColumn("__row", F.monotonically_increasing_id()).orderBy(*keys, "__row").drop("__row")


def top_k(df: DataFrame, k: int, *order: ColumnLike | int) -> DataFrame:
    """First ``k`` rows in ``order``.

    ``orderBy`` directly followed by ``limit`` plans as a top-k per partition
    and a merge of at most ``k`` rows each; no global sort happens.
    """
    return sort_rows(df, *order).limit(k)
