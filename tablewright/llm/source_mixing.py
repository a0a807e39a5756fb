"""Mixing sources to target weights.

Each document gets a random but repeatable key. Within a source, documents are
taken in the order of their keys until the source's budget of words is used up,
after as many whole passes over the source as the budget holds. Because the keys
are spread evenly, word counts by slice of the key range give prefix sums without
sorting the corpus: only the slice in which a source's budget ends is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.common import cut_lineage, join_hot_keys, set_aside

SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"
PLAN_COLUMNS = ("source_size", "target", "passes", "cut_key", "cut_left", "cut_size")


def word_count(text: str) -> Column:
    """Number of words that ASCII white space separates; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: str) -> Column:
    """A key without nulls that sorts like the source by code points, null last."""
    return F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1"))


def random_key(columns: Sequence[str], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float
) -> DataFrame:
    """Add ``target`` to a table of ``_source`` and ``source_size``.

    Sources in key order weigh ``weights``, repeating. They share ``share`` times
    the total size by weight, but none gets more than ``max_repeats`` times its
    size; what is cut off there goes to the others by weight. The table has one
    row for each source of the mix and passes through one task.
    """
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.row_number().over(Window.orderBy("_source")) - 1) % len(weights) + 1,
    )
    everything = Window.orderBy(F.lit(0)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fullest_first = Window.orderBy(F.col("_cap") / F.col("_weight"), "_source")
    earlier = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    later = fullest_first.rowsBetween(0, Window.unboundedFollowing)
    rows = sizes.withColumn("_weight", weight).withColumns(
        {
            "_cap": F.lit(float(max_repeats)) * F.col("source_size"),
            "_total": F.lit(float(share)) * F.sum("source_size").over(everything),
        }
    )
    # Words for each unit of weight if this source and all after it stay below their caps.
    rows = rows.withColumn(
        "_level",
        (F.col("_total") - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0)))
        / F.sum("_weight").over(later),
    )
    holds = F.col("_level") * F.col("_weight") <= F.col("_cap")
    level = F.min(F.when(holds, F.struct(F.col("_cap") / F.col("_weight"), "_level")))
    rows = rows.withColumn("_level", level.over(everything)["_level"])
    target = F.coalesce(F.least(F.col("_level") * F.col("_weight"), "_cap"), "_cap")
    return rows.select("_source", "source_size", target.alias("target"))


def plan_mix(
    sized: DataFrame, weights: Sequence[float], share: float, max_repeats: float
) -> DataFrame:
    """One row for each source: its target, its whole passes, and where its last pass ends.

    ``sized`` has ``_source``, ``_key`` and ``size``. In the last pass, rows below
    ``cut_key`` are taken whole, and rows at it share ``cut_left`` words.
    """
    by_key = sized.groupBy("_source", "_key").agg(F.sum("size").alias("size"))
    slices = by_key.withColumn("_slice", F.floor(F.col("_key") / F.lit(2.0**64 / SLICES)))
    slices = cut_lineage(slices)
    by_slice = slices.groupBy("_source", "_slice").agg(F.sum("size").alias("_words"))
    sizes = by_slice.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.expr("try_divide(_budget, source_size)"), F.lit(0.0))
    targets = (
        source_targets(sizes, weights, share, max_repeats)
        .withColumn("_budget", budget)
        .withColumn("passes", F.floor(passes).cast("long"))
        .withColumn("_rest", F.col("_budget") - F.col("passes") * F.col("source_size"))
    )
    in_order = Window.partitionBy("_source").orderBy("_slice")
    ends = by_slice.withColumn("_end", F.sum("_words").over(in_order)).join(targets, "_source")
    last = ends.filter(
        (F.col("_end") > F.col("_rest")) & (F.col("_end") - F.col("_words") <= F.col("_rest"))
    ).select("_source", "_slice", "_rest", (F.col("_end") - F.col("_words")).alias("_before"))
    by_order = Window.partitionBy("_source").orderBy("_key")
    cuts = (
        slices.join(last, ["_source", "_slice"])
        .withColumn("_end", F.col("_before") + F.sum("size").over(by_order))
        .filter(
            (F.col("_end") > F.col("_rest")) & (F.col("_end") - F.col("size") <= F.col("_rest"))
        )
        .select(
            "_source",
            F.col("_key").alias("cut_key"),
            (F.col("_rest") - F.col("_end") + F.col("size")).alias("cut_left"),
            F.col("size").alias("cut_size"),
        )
    )
    return cut_lineage(targets.join(cuts, "_source", "left").select("_source", *PLAN_COLUMNS))


def sized_documents(
    documents: DataFrame, text: str, source: str, key: Sequence[str], seed: int
) -> DataFrame:
    return documents.withColumns(
        {
            "size": word_count(text),
            "_source": source_key(source),
            "_key": random_key(key, seed),
        }
    )


def mix_shares(
    documents: DataFrame,
    text: str = "text",
    source: str = "source",
    key: Sequence[str] = ("doc_id",),
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """How many words of each document the mix takes, its repeats counted (``taken``).

    Returns the documents without ``text``, with ``size``, ``source_size``,
    ``target`` and ``taken``; columns with those names are replaced. The document
    at which a source's budget ends gives only the words that are left, so each
    source is met exactly, to the rounding of its target. Null texts have size 0
    and give nothing. Null sources form one source. Rows with equal ``key`` values
    are drawn together. Reruns and other partitionings give the same mix.
    """
    documents = documents.drop("size", "source_size", "target", "taken")
    documents, names = set_aside(documents, (text, source, *key))
    sized = cut_lineage(sized_documents(documents, text, source, key, seed).drop(text))
    plan = plan_mix(sized, weights, share, max_repeats)
    last = (
        F.when(F.col("_key") < F.col("cut_key"), F.col("size"))
        .when(
            F.col("_key") == F.col("cut_key"),
            F.expr("cast(cast(cut_left as decimal(19,0)) * size / cut_size as bigint)"),
        )
        .otherwise(0)
    )
    rows = join_hot_keys(sized, plan, "_source")
    taken = F.col("passes") * F.col("size") + last
    others = [c for c in documents.columns if c != text]
    shares = rows.select(*others, "size", "source_size", "target", taken.cast("long").alias("taken"))
    return shares.withColumnsRenamed(names)


def draw_mix(
    documents: DataFrame,
    text: str = "text",
    source: str = "source",
    key: Sequence[str] = ("doc_id",),
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: whole documents, each repeated as often as the mix takes it.

    As documents stay whole, a source misses its target by half a document at
    most: the document at which the budget ends is taken if half of it fits.
    """
    documents, names = set_aside(documents, (text, source, *key))
    sized = sized_documents(documents, text, source, key, seed)
    plan = plan_mix(sized.select("_source", "_key", "size"), weights, share, max_repeats)
    last = (F.col("_key") < F.col("cut_key")) | (
        (F.col("_key") == F.col("cut_key")) & (2 * F.col("cut_left") >= F.col("cut_size"))
    )
    keyed = documents.withColumns({"_source": source_key(source), "_key": random_key(key, seed)})
    times = F.col("passes") + F.coalesce(last, F.lit(False)).cast("long")
    rows = join_hot_keys(keyed, plan, "_source", salt_by=("_key",))
    rows = rows.withColumn("_time", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
    return rows.select(*documents.columns).withColumnsRenamed(names)
