"""Allow and block rules for URLs, as a range join by sorted sweep.

A host written backwards, label by label, turns "this host and its subdomains"
into an interval of sorted keys: everything that starts with ``net.example.``.
URLs are dealt out by key ranges and sorted. Each task then walks its range once
with a stack of the rules whose intervals are open, which are nested by nature,
so memory holds only the rules that apply at that point.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.common import task_count

CUTS_PER_TASK = 20
URL_PARTS = r"://([^/?#]*)([^?#]*)"


def url_part(url: str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(F.col(url), URL_PARTS, group), F.lit(""))


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(url_part(url, 1), upper, upper.lower())


def path_of(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return url_part(url, 2)


def host_key(host: str) -> Column:
    """``www.example.net`` as ``net.example.www.``, so that subdomains sort behind their host."""
    labels = F.reverse(F.split(F.col(host), r"\."))
    return F.concat(F.array_join(labels, "."), F.lit("."))


class OpenRules:
    """The rules whose host is the current host or above it, as a stack of hosts."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, tuple[str, str]], list[int]]] = []

    def close_before(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def open(self, key: str, path: str, rule: str, verdict: str) -> None:
        self.close_before(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}, []))
        _, paths, lengths = self.stack[-1]
        if path not in paths or verdict == "block":
            paths[path] = (rule, verdict)
        if len(path) not in lengths:
            lengths.append(len(path))
            lengths.sort(reverse=True)

    def longest(self, path: str) -> tuple[str, str] | None:
        best = None
        for _, paths, lengths in reversed(self.stack):
            for length in lengths:
                found = paths.get(path[:length]) if length <= len(path) else None
                if found:
                    if best is None or len(found[0]) > len(best[0]):
                        best = found
                    break
        return best


def judge_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits
    a URL if the URL's host is the rule's or a subdomain of it, and the URL's path
    starts with the rule's. The longest fitting rule decides, counted over host and
    path together; between rules of the same text, block wins. A URL that no rule fits gets
    ``default`` and a null ``rule``. Null URLs and URLs without ``://`` have an
    empty host and path, which no rule fits. Rules with a null are ignored, and so
    are rules without a host. Columns of ``pages`` with the new names are replaced.
    """
    session = pages.sparkSession
    pages = pages.drop(*[c for c in ("host", "path", "rule", "verdict") if c != url])
    urls = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    # The hash lets the URLs of one busy host, or one URL many times over, spread over tasks.
    spread = F.hex(F.xxhash64(*[c for c in pages.columns if c != url], url))
    urls = urls.withColumn("_key", F.concat(host_key("host"), F.lit("\0"), spread))

    # The sample decides only where the sorted keys are cut into tasks, not what they get.
    tasks = task_count(session)
    wanted = CUTS_PER_TASK * tasks
    share = min(1.0, 2 * wanted / max(1, pages.count()))
    sample = sorted(r[0] for r in urls.select("_key").sample(share, seed=1).limit(4 * wanted).collect())
    cuts = [sample[len(sample) * k // tasks] for k in range(1, tasks)] if sample else []

    @F.arrow_udf(T.IntegerType())
    def part_of(keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts, key) for key in keys.to_pylist()], pa.int32())

    urls = urls.withColumn("_part", part_of("_key"))
    named = rules.dropna(subset=["host", "path", "verdict"]).filter("host != ''")
    named = named.withColumn("_key", host_key("host"))
    past_subdomains = F.concat(F.expr("left(_key, length(_key) - 1)"), F.lit("/"))
    spans = F.sequence(part_of("_key"), part_of(past_subdomains))
    starts = named.select(
        F.col("path").alias("_rule_path"),
        F.concat("host", "path").alias("_rule"),
        F.col("verdict").alias("_rule_verdict"),
        "_key",
        F.explode(spans).alias("_part"),
    )
    rows = (
        urls.unionByName(starts, allowMissingColumns=True)
        .repartitionById(tasks, "_part")
        .sortWithinPartitions("_part", "_key")
    )
    kept = [*pages.columns, "host", "path"]
    schema = T.StructType(
        [rows.schema[c] for c in kept]
        + [T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())]
    )

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = OpenRules()
        for batch in batches:
            names = ("_key", "path", "_rule_path", "_rule", "_rule_verdict")
            columns = [batch.column(name).to_pylist() for name in names]
            at, found = [], []
            for k, (key, path, rule_path, rule, verdict) in enumerate(zip(*columns)):
                if rule is not None:
                    opened.open(key, rule_path, rule, verdict)
                else:
                    opened.close_before(key)
                    at.append(k)
                    found.append(opened.longest(path) or (None, default))
            urls = batch.select(kept).take(pa.array(at, pa.int64()))
            verdicts = [pa.array([f[k] for f in found], pa.string()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*urls.columns, *verdicts], names=schema.names)

    return rows.mapInArrow(sweep, schema)
