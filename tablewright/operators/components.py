"""Records that belong together, directly or through a chain of others."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.relational import filter_null, group_sum
from tablewright.session import cut_lineage


def _to_lowest_of_low(edges: DataFrame) -> DataFrame:
    """Link every node to the lowest neighbour of its lower neighbours."""
    lowest = edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("lowest"))
    return edges.join(lowest, "low", "left").select("high", F.coalesce("lowest", "low").alias("low"))


def _to_own_lowest(edges: DataFrame) -> DataFrame:
    """Link every node, and its lower neighbours, to the lowest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    passed_on = edges.join(lowest, "high").filter("low > lowest").select(F.col("low").alias("high"), "lowest")
    return passed_on.union(lowest).toDF("high", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the lowest node it reaches, for all nodes of ``links`` (a, b).

    Alternates between the two steps above until nothing changes, when every component
    is a star around its lowest node. The number of rounds grows with the logarithm of
    the longest chain, and no round has more links than the first. Each round is written
    to the shared folder. Spark splits the joins of a node with very many links.
    """
    ends = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges, before = cut_lineage(ends.filter("high IS NOT NULL").distinct()), None
    alone = edges.filter("high = low")
    stars = edges.filter("high > low")
    checksum = (F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    while (now := stars.agg(*checksum).first()) != before:
        stars, before = cut_lineage(_to_own_lowest(_to_lowest_of_low(stars))), now
    members = stars.union(stars.select("low", "low")).union(alone).toDF("node", "component")
    return members.groupBy("node").agg(F.min("component").alias("component"))


def link_records(df: DataFrame, id_col: str, keys: Mapping[str, Column]) -> DataFrame:
    """Group the rows of ``df`` that share a value of any key, directly or through other rows.

    Returns ``id_col``, ``group_id`` (the lowest id of the group) and ``records`` (its
    rows), one row per input row. A NULL key links nothing. Rows are first reduced to one
    for each combination of keys, so copies and busy keys cost no more than their
    different combinations.
    """
    names = [f"__{name}" for name in keys]
    rows = df.select(id_col, F.struct(*[key.alias(n) for n, key in zip(names, keys.values())]).alias("__keys"))
    linked = F.coalesce(*[F.col(f"__keys.{n}").cast("string") for n in names]).isNotNull()
    combined = cut_lineage(
        rows.filter(linked).groupBy("__keys").agg(F.min(id_col).alias("__first"), F.count("*").alias("__n"))
    )
    links = None
    for name in names:
        keyed = combined.select(F.col(f"__keys.{name}").alias("__key"), "__first")
        keyed = filter_null(keyed, "__key", is_null=False)
        lowest = keyed.groupBy("__key").agg(F.min("__first").alias("b"))
        some = keyed.join(lowest, "__key").select(F.col("__first").alias("a"), "b")
        links = some if links is None else links.union(some)
    found = connected_components(links).withColumnRenamed("node", "__first")
    grouped = cut_lineage(combined.join(found, "__first"))
    sizes = group_sum(grouped, ["component"], {"records": "__n"})
    groups = grouped.join(sizes, "component").select("__keys", F.col("component").alias("group_id"), "records")
    unlinked = rows.filter(~linked).select(id_col, F.col(id_col).alias("group_id"), F.lit(1).cast("long").alias("records"))
    return rows.filter(linked).join(groups, "__keys").select(id_col, "group_id", "records").union(unlinked)
