"""Cheap summaries for very large tables: distinct counts, quantiles, heavy hitters.

All three are single aggregations with map-side partial state of bounded size
(a HyperLogLog++ register array, a quantile summary, one partial sum per key),
so a group holding a third of the rows costs no more shuffle than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(
    df: DataFrame, keys: Sequence[str], col: str, rsd: float = 0.01, out: str = "distinct"
) -> DataFrame:
    """Estimated distinct non-NULL ``col`` values per group, with the exact row count.

    HyperLogLog++ with relative standard deviation ``rsd``; the estimate is
    capped by the exact number of counted rows, which it can never exceed.
    """
    rows = df.filter(F.col(col).isNotNull())
    agg = rows.groupBy(*keys).agg(
        F.approx_count_distinct(col, rsd).alias("__est"), F.count(F.lit(1)).alias("lines")
    )
    return agg.select(*keys, F.least(F.col("__est"), F.col("lines")).cast("bigint").alias(out), "lines")


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
    count_name: str = "priced",
) -> DataFrame:
    """Approximate quantiles of ``col`` per group, with the exact non-NULL count.

    Each returned value is one of the group's values whose rank is within
    ``1/accuracy`` of the requested rank.  Groups with no value are absent.
    """
    rows = df.filter(F.col(col).isNotNull())
    agg = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(col, list(probabilities), accuracy).alias("__q"),
    )
    return agg.select(
        *keys, count_name, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)]
    )


def top_totals(df: DataFrame, key: str, measure: str, k: int, out: str) -> DataFrame:
    """The ``k`` keys with the largest total ``measure``, ties by key.

    Exact: a grouped sum (partial sums per map task) followed by a top-k that
    merges at most ``k`` rows per partition.  Its error is zero, which meets
    any heavy-hitter error bound, and it costs one shuffle of one partial sum
    per key and task.
    """
    totals = df.groupBy(key).agg(F.sum(measure).alias(out))
    return totals.orderBy(F.col(out).desc(), F.col(key).asc_nulls_first()).limit(k)
