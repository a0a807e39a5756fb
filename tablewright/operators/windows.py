"""Window operators: running totals, prior totals, whole-partition totals,
row numbering and keep-first de-duplication.

Running totals pre-aggregate to one row per (entity, time) before the ordered
window and join the totals back on (entity, time).  The window therefore sorts
one row per entity-day however many rows share a day, and the join back is
keyed on both columns, so a hot entity spreads over many tasks instead of
landing whole in one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import shared_dir

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    measures: Mapping[str, ColumnLike],
    pre_aggregate: bool = True,
) -> DataFrame:
    """Add cumulative sums per entity, ordered by ``order``.

    Rows that tie on ``order`` share one value (the running total through the
    whole tie).  NULL measures are skipped; the total is NULL until the first
    value.  ``measures`` maps output names to the expression summed.
    """
    if not pre_aggregate:
        w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
        return df.withColumns({n: F.sum(_col(e)).over(w) for n, e in measures.items()})

    tmp = {n: f"__step_{i}" for i, n in enumerate(measures)}
    daily = df.groupBy(*keys, order).agg(*[F.sum(_col(e)).alias(tmp[n]) for n, e in measures.items()])
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = daily.select(
        *[F.col(k).alias(f"__key_{k}") for k in (*keys, order)],
        *[F.sum(F.col(tmp[n])).over(w).alias(n) for n in measures],
    )
    cond = None
    for k in (*keys, order):
        c = df[k].eqNullSafe(totals[f"__key_{k}"])
        cond = c if cond is None else cond & c
    joined = df.join(totals, cond, "inner")
    return joined.select(*[df[c] for c in df.columns], *[totals[n] for n in measures])


def running_total_over_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order: str,
    left_measures: Mapping[str, ColumnLike] | None = None,
    right_measures: Mapping[str, ColumnLike] | None = None,
) -> DataFrame:
    """Running totals over the rows of ``left`` joined to ``right`` on (keys, order).

    Returns one row per (keys, order) value present on both sides with the
    cumulative sums of the measures over all joined pairs dated on or before
    it.  The pairs are never built for this: over one (keys, order) value the
    pairs sum a left measure once per matching right row, so the day's
    contribution is the left sum times the right row count (and the other way
    round for right measures).  Each side is reduced by its own map-side
    aggregation, the two small per-day tables are joined, and the ordered
    window runs over one row per entity-day.  Join the result to the pairs on
    (keys, order): the pairs are already partitioned on those columns, so only
    the small totals move.
    """
    left_measures = dict(left_measures or {})
    right_measures = dict(right_measures or {})
    group = [*keys, order]
    left_day = left.groupBy(*group).agg(
        F.count(F.lit(1)).alias("__left_n"),
        *[F.sum(_col(e)).alias(f"__left_{n}") for n, e in left_measures.items()],
    )
    right_day = right.groupBy(*group).agg(
        F.count(F.lit(1)).alias("__right_n"),
        *[F.sum(_col(e)).alias(f"__right_{n}") for n, e in right_measures.items()],
    )
    daily = left_day.join(right_day, group, "inner")
    contributions = {n: F.col(f"__left_{n}") * F.col("__right_n") for n in left_measures}
    contributions.update({n: F.col(f"__right_{n}") * F.col("__left_n") for n in right_measures})
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(*group, *[F.sum(e).over(w).alias(n) for n, e in contributions.items()])


def repeat_rows(df: DataFrame, times: str, piece_rows: int = 10_000) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column.

    A row to repeat very often is cut into pieces of at most ``piece_rows`` rows, which
    are dealt over all tasks before they expand.
    """
    others = [c for c in df.columns if c != times]
    pieces = df.withColumn("__piece", F.explode(F.expr(f"sequence(0L, ({times} - 1) div {piece_rows})")))
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.repartition(n, *others, "__piece")
    size = F.least(F.lit(piece_rows).cast("long"), F.col(times) - F.col("__piece") * piece_rows)
    return dealt.withColumn("__i", F.explode(F.sequence(F.lit(1).cast("long"), size))).select(*others)


def prior_total(running: ColumnLike, value: ColumnLike) -> Column:
    """The total before the current row's value: running total minus value.

    NULL when either is NULL, and 0 at the first value.
    """
    return _col(running) - _col(value)


def partition_totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, ColumnLike],
    carry: Sequence[str] = (),
    finish: Mapping[str, str] | None = None,
) -> DataFrame:
    """Whole-group sums, one row per group, optionally repeated per carried value.

    Without ``carry`` this is a plain grouped sum (partial sums are combined
    before the shuffle).  With ``carry`` the rows are per (keys, carry) value,
    each carrying the total over all its group's rows: sums are first taken
    per (keys, carry) and then re-summed over the small result with a window
    partitioned by ``keys``.  ``finish`` optionally casts each output column.
    """
    partial = df.groupBy(*keys, *carry).agg(*[F.sum(_col(e)).alias(n) for n, e in measures.items()])
    if carry:
        w = Window.partitionBy(*keys)
        partial = partial.withColumns({n: F.sum(F.col(n)).over(w) for n in measures})
    if finish:
        partial = partial.withColumns({n: F.col(n).cast(t) for n, t in finish.items()})
    return partial


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], out: str = "Row_Numb") -> DataFrame:
    """Number rows from 1 within each group of equal ``keys`` (NULL equals NULL)."""
    w = Window.partitionBy(*keys).orderBy(*[_col(o) for o in order])
    return df.withColumn(out, F.row_number().over(w))


def running_sum_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: ColumnLike,
    out: str,
    previous: Mapping[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Running sum of ``weight`` within each group of equal ``keys`` (NULL
    equals NULL) in ascending ``order``, through the current row, and values
    of the row just before.

    ``order`` must tell every two rows of a group apart (end it with a unique
    id).  ``weight`` must not be NULL.  ``previous`` maps output names to
    columns whose value on the preceding row of the group is wanted; the
    first row of a group gets NULL.

    An ordered window would send each group whole to one task, and a group may hold
    a third of the table.  So the rows are range-partitioned
    on (keys, order), which splits a large group into runs over consecutive
    partitions.  Each (partition, group) run is summed on its own; then a
    summary with one row per partition (its first group and its last row)
    gives each run that continues a group the total and last row of the runs
    before it.  The summary's size is bounded by the partition count, not by
    the data, so it is broadcast to the runs.  The summed runs are written
    once to the shared folder (``spark.checkpoint.dir``), which also cuts the
    lineage a lost executor would otherwise recompute.
    """
    previous = dict(previous or {})
    ordering = [F.col(c).asc_nulls_first() for c in order]
    amount = _col(weight)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part, local, position = "__part", "__local", "__position"
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in (*keys, *order)]).withColumn(
        part, F.spark_partition_id()
    )
    w = Window.partitionBy(part, *keys).orderBy(*ordering)
    # Range bounds come from a sample of the input, so a recomputation could
    # draw other bounds.  The summed runs are checkpointed into the shared
    # folder once; the rows and the summary both read those stored rows.
    shared_dir(df.sparkSession)
    summed = ranged.withColumns(
        {
            local: F.sum(amount).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            position: F.row_number().over(w),
            **{f"__lag_{name}": F.lag(c).over(w) for name, c in previous.items()},
        }
    ).checkpoint()

    # One row per partition: its first group, and its last row with the total
    # of that row's run.  Struct order is ascending with NULL first, the same
    # order the range partitioning uses.  Fields are named by position
    # because a carried column may also be a key or an order column.
    key_fields = [F.col(c).alias(f"k{i}") for i, c in enumerate(keys)]
    summary = summed.groupBy(part).agg(
        F.min(F.struct(*key_fields)).alias("__first"),
        F.max(
            F.struct(
                F.struct(*key_fields).alias("key"),
                *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                F.col(local).alias("run"),
                *[F.col(c).alias(f"p{i}") for i, c in enumerate(previous.values())],
            )
        ).alias("__last"),
    )
    by_group = Window.partitionBy("__last.key").orderBy(part).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_order = Window.orderBy(part)
    summary = summary.select(
        part,
        "__first",
        F.col("__last.key").alias("__last_key"),
        F.sum("__last.run").over(by_group).alias("__through"),
        *[F.col(f"__last.p{i}").alias(f"__carry_{name}") for i, name in enumerate(previous)],
    )
    continues = F.lag("__last_key").over(in_order).eqNullSafe(F.col("__first"))
    offsets = summary.select(
        part,
        "__first",
        F.when(continues, F.lag("__through").over(in_order)).otherwise(F.lit(0)).alias("__offset"),
        *[F.when(continues, F.lag(f"__carry_{name}").over(in_order)).alias(f"__carry_{name}") for name in previous],
    )

    joined = summed.join(F.broadcast(offsets), part, "left")
    first_run = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keys)]).eqNullSafe(F.col("__first"))
    offset = F.when(first_run, F.col("__offset")).otherwise(F.lit(0))
    result = joined.withColumns(
        {
            out: F.col(local) + offset,
            **{
                name: F.when(first_run & (F.col(position) == 1), F.col(f"__carry_{name}")).otherwise(
                    F.col(f"__lag_{name}")
                )
                for name in previous
            },
        }
    )
    return result.select(*df.columns, out, *previous)


def number_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "row_number",
    previous: Mapping[str, str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows from 1 within each group of equal ``keys`` (NULL equals NULL)
    in ascending ``order``, and carry values of the row just before.

    The number is a running count, so a large group is split over many tasks as :func:`running_sum_in_order` describes.
    """
    counted = running_sum_in_order(
        df, keys, order, F.lit(1), out, previous, partitions
    )
    return counted.withColumn(out, F.col(out).cast("int"))


def median_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    count: str,
    out: str = "median",
) -> DataFrame:
    """Exact median per group from rows of (keys, value, count of that value).

    ``counts`` holds each distinct non-NULL numeric ``value`` of a group once
    with how many rows carry it.  The median is the middle value, or halfway
    between the two middle values, as SQL's continuous median defines it.
    Groups without rows get no row.

    Two running sums of the counts, one from the smallest value up and one
    from the largest down, tell every distinct value the ranks it covers and
    the group's size; only the one or two values covering the middle ranks
    are kept and then combined by a grouped aggregation.  No task holds a
    group's values at once, and a group with many distinct values is split
    as :func:`running_sum_in_order` describes.
    """
    up = running_sum_in_order(counts, keys, [value], count, "__upto")
    down = running_sum_in_order(
        up.withColumn("__desc", -F.col(value)), keys, ["__desc"], count, "__from"
    )
    size = F.col("__upto") + F.col("__from") - F.col(count)
    before = F.col("__upto") - F.col(count)
    low, high = F.floor((size - 1) / 2), F.ceil((size - 1) / 2)

    def covers(rank: Column) -> Column:
        return (before <= rank) & (rank < F.col("__upto"))

    middle = down.select(*keys, value, covers(low).alias("__low"), covers(high).alias("__high")).filter(
        F.col("__low") | F.col("__high")
    )
    picked = middle.groupBy(*keys).agg(
        F.max(F.when(F.col("__low"), F.col(value))).alias("__low_value"),
        F.max(F.when(F.col("__high"), F.col(value))).alias("__high_value"),
    )
    return picked.select(
        *keys,
        (F.col("__low_value") + (F.col("__high_value") - F.col("__low_value")) * 0.5).alias(out),
    )


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike]) -> DataFrame:
    """Keep only the first row of each group of equal ``keys``.

    Planned as a window group limit that already keeps one row per group
    inside each input partition, before the shuffle, so a hot group costs one
    row per map task on the wire.
    """
    tmp = "__row_number"
    return number_rows(df, keys, order, tmp).filter(F.col(tmp) == 1).drop(tmp)
