"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import shared_dir


def task_count(spark: SparkSession) -> int:
    """Number of shuffle partitions the session is sized for."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Work after this point doesn't repeat what came before when an executor is
    lost. Spark removes the files once the result is no longer referenced.
    """
    shared_dir(df.sparkSession)  # makes sure that a checkpoint folder is set
    return df.checkpoint()


def join_hot_keys(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
    salts: int = 32,
) -> DataFrame:
    """Join where a few keys may hold a large share of ``left``.

    ``left`` deals the rows of each key over ``salts`` tasks by a hash of
    ``salt_by`` (all columns unless given), and ``right``, which has few rows for
    each key, is repeated once for each of them. A null key joins nothing.
    """
    salt = F.pmod(F.xxhash64(*(salt_by or left.columns)), F.lit(salts)).cast("int")
    copies = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.withColumn("_salt", salt).join(copies, [key, "_salt"], how).drop("_salt")


def likely_rows(rows: DataFrame, wanted: DataFrame, key: str, most_bits: int = 1 << 26) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``wanted``, before they are joined.

    Every wanted row stays, null keys too, and a few others. Wide rows that a join would
    drop then don't cross the network. Each wanted key sets one bit by its hash. The bits
    are looked up in pieces of 4 kB and never take more than ``most_bits`` in all; with
    very many wanted keys, more of the other rows stay.
    """
    piece = 1 << 15
    bits = piece
    while bits < min(16 * wanted.count(), most_bits):
        bits *= 2
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    marks = (
        wanted.select(place.alias("_place"))
        .groupBy(F.floor(F.col("_place") / piece).alias("_piece"))
        .agg(F.bitmap_construct_agg(F.col("_place") % piece).alias("_marks"))
    )
    placed = rows.withColumn("_place", place).withColumn("_piece", F.floor(F.col("_place") / piece))
    byte = F.expr(f"cast(conv(hex(substring(_marks, cast(_place % {piece} div 8 as int) + 1, 1)), 16, 10) as int)")
    is_set = F.expr("shiftleft(1, cast(_place % 8 as int))").bitwiseAND(byte) != 0
    return placed.join(F.broadcast(marks), "_piece").filter(is_set).select(*rows.columns)


def set_aside(documents: DataFrame, used: Sequence[str]) -> tuple[DataFrame, dict[str, str]]:
    """Rename the columns that an operator doesn't use, so that none clashes with its own.

    Also returns the names that give them back with ``withColumnsRenamed``.
    """
    others = [c for c in documents.columns if c not in used]
    names = {f"_aside{i}": c for i, c in enumerate(others)}
    return documents.withColumnsRenamed(dict(zip(others, names))), names


def crc32_remainder(column: str, modulus: int) -> Column:
    """crc32 of a column's text form, modulo ``modulus``: a fixed fold of the rows."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    return F.pmod(F.crc32(text.cast("binary")), F.lit(modulus))


def hash_sample(rows: DataFrame, by: str, per_value: int, key: str = "doc_id") -> DataFrame:
    """The ``per_value`` rows with the lowest key hash for each value of ``by``.

    Hashes of different keys are even, so a value's row count tells below which hash
    its lowest rows lie. Only rows up to there, with a wide margin, are sorted: what
    one task gets is bounded by ``per_value``, however many rows a value has. If
    most rows repeat a few keys, the sample may be smaller.
    """
    rows = cut_lineage(rows)
    counts = rows.groupBy(by).agg(F.count("*").alias("_rows"))
    enough = per_value + 12 * per_value**0.5 + 100
    place = (F.xxhash64(key).cast("double") + 2.0**63) / 2.0**64
    low = join_hot_keys(rows, counts, by, salt_by=(key,)).filter(place * F.col("_rows") <= enough)
    order = Window.partitionBy(by).orderBy(F.xxhash64(key), key)
    first = low.drop("_rows").withColumn("_n", F.row_number().over(order))
    return first.filter(F.col("_n") <= per_value).drop("_n")
