"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.common import cut_lineage


def rows_of(*pairs: tuple[str, str]) -> Column:
    """One row (node, low) for each pair of columns."""
    return F.inline(F.array(*(F.struct(F.col(a).alias("node"), F.col(b).alias("low")) for a, b in pairs)))


def closer_to_lowest(links: DataFrame) -> DataFrame:
    """Links (node, low) that join the same nodes as before, each to a lower one.

    First every node hands its higher neighbours to the lowest node next to it, then
    each node hands its lower neighbours to the lowest of them.
    """
    of_node = Window.partitionBy("node")
    near = links.select(rows_of(("node", "low"), ("low", "node")))
    near = near.withColumn("_lowest", F.least("node", F.min("low").over(of_node)))
    handed = near.filter("low >= node").select(F.col("low").alias("node"), F.col("_lowest").alias("low"))
    handed = handed.withColumn("_lowest", F.min("low").over(of_node))
    return handed.select(rows_of(("node", "_lowest"), ("low", "_lowest"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the lowest node it reaches, for all nodes of ``links`` (a, b).

    Links are moved to lower nodes until nothing changes. Then each node has one link, to
    the lowest of its component. The rounds grow with the logarithm of a chain's length.
    A round shuffles pairs of numbers three times and joins nothing, as the driver keeps
    threads and memory for each shuffle and broadcast of the many short jobs. All links of
    a node are sorted in one task, on disk if they are very many.
    """
    ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    found, before = ends.select(rows_of(("node", "low"), ("low", "low"))), None
    while True:
        found = cut_lineage(closer_to_lowest(found))
        now = found.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == before:
            return found.withColumnRenamed("low", "component")
        before = now
