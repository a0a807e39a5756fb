"""Filling missing values from related rows of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks over which the rows of one key are dealt before a join.
SALTS = 32


def peer_donors(df: DataFrame, key: str, col: str, out: str = "__donor", needed: bool = False) -> DataFrame:
    """One row per key with the smallest non-NULL ``col`` among its rows.

    With ``needed``, only keys that also have a row without ``col``.

    A grouped minimum with map-side partial aggregation: a key with millions
    of rows sends one partial value per map task.
    """
    keyed = df.filter(F.col(key).isNotNull())
    if not needed:
        return keyed.filter(F.col(col).isNotNull()).groupBy(key).agg(F.min(col).alias(out))
    found = keyed.groupBy(key).agg(F.min(col).alias(out), F.bool_or(F.col(col).isNull()).alias("__lacks"))
    return found.filter(F.col("__lacks") & F.col(out).isNotNull()).drop("__lacks")


def join_spread(df: DataFrame, few: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``df`` to ``few``, which holds one row per ``key``.

    The rows of each key are dealt over ``SALTS`` tasks, as one key may hold a
    large share of ``df``; ``few`` is repeated once for each of them. The copies
    come from a cross join, as Spark counts them in its size estimate then. It
    doesn't count exploded rows, and would broadcast the copies of a large ``few``.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(SALTS))
    copies = few.crossJoin(df.sparkSession.range(SALTS).toDF("__salt"))
    return df.withColumn("__salt", salt).join(copies, [key, "__salt"], how).drop("__salt")


def fill_from_peers(df: DataFrame, key: str, col: str) -> DataFrame:
    """Fill NULLs of ``col`` from another row with the same ``key``.

    The value taken is the smallest non-NULL one of the key (binary order), so
    the result is deterministic.  Rows with a NULL key, or whose key has no
    donor, keep their NULL.  Row count and column order are unchanged.

    Donors are aggregated first (one partial value per key and map task). Only the
    rows that need a value are joined, and only to donors of keys with such rows;
    every other row passes through without being shuffled.  The work grows with the row count, not
    with the square of a key's rows, and the output carries no partitioning
    by ``key`` that would pin a hot key to one task in later steps.
    """
    donors = peer_donors(df, key, col, needed=True)
    needs = F.col(col).isNull() & F.col(key).isNotNull()
    keep = df.filter(~needs)
    filled = join_spread(df.filter(needs), donors, key, "left")
    filled = filled.select(
        *[F.coalesce(F.col(col), F.col("__donor")).alias(col) if c == col else F.col(c) for c in df.columns]
    )
    return keep.unionByName(filled)


def peer_pairs(df: DataFrame, key: str, id_col: str, col: str, piece_rows: int = 10_000) -> DataFrame:
    """Each row lacking ``col`` paired with every other row of the same key.

    Returns ``a_<col>, a_<key>, b_<key>, b_<col>``, one row per pair; rows with
    a NULL key pair with nothing.  ``id_col`` must be unique: it tells a row
    from its partners.  The output grows with the number of rows lacking
    ``col`` times the rows of their key; it is a review listing, not a way to
    fill values (use :func:`fill_from_peers`).

    A pair row carries only the key and the partner's value, so the pairs are
    never joined row by row.  Per key, ``m`` rows lack ``col`` and ``c`` rows
    hold a value ``v``: value ``v`` appears in ``m * c`` pairs, and NULL in
    ``m * (m - 1)`` (a row is not its own partner).  Those counts come from
    grouped counts with map-side partial aggregation.  Each count is cut into
    pieces of at most ``piece_rows`` rows, the pieces are spread by hash over
    a fixed number of partitions, and each piece expands to its rows there,
    so a key holding a third of the table is written by many tasks.
    """
    keyed = df.filter(F.col(key).isNotNull())
    per_value = keyed.groupBy(key, col).agg(F.count(F.lit(1)).alias("__c"))
    missing = per_value.filter(F.col(col).isNull()).select(key, F.col("__c").alias("__m"))
    counts = per_value.join(missing, key).select(
        key,
        col,
        (F.col("__m") * F.col("__c") - F.when(F.col(col).isNull(), F.col("__m")).otherwise(F.lit(0))).alias("__n"),
    )
    counts = counts.filter(F.col("__n") > 0)
    pieces = counts.select(
        key,
        col,
        "__n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("__n") / piece_rows).cast("long") - 1)).alias(
            "__piece"
        ),
    )
    pieces = pieces.withColumn("__size", F.least(F.lit(piece_rows).cast("long"), F.col("__n") - F.col("__piece") * piece_rows))
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = pieces.repartition(n, key, col, "__piece")
    rows = spread.select(key, col, F.explode(F.sequence(F.lit(1).cast("long"), F.col("__size"))).alias("__i"))
    value_type = dict(df.dtypes)[col]
    return rows.select(
        F.lit(None).cast(value_type).alias(f"a_{col}"),
        F.col(key).alias(f"a_{key}"),
        F.col(key).alias(f"b_{key}"),
        F.col(col).alias(f"b_{col}"),
    )
