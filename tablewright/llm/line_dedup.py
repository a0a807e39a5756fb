"""Deletes repeated runs of lines, keeping the first copy.

A document is a sequence of line ids. Prefix doubling names runs of 1, 2, 4 and
more lines: a run's name is made from the names of its halves, so equal runs have
equal names and no text is compared. For each line, the shortest run from there
with ``min_words`` words is named in this way. All suffixes that begin with that
run form one interval of the corpus's suffix array, whose common prefix holds at
least ``min_words`` words. As only the members of an interval matter, and not the
order of intervals, they are brought together by name instead of sorted.

The first member of an interval stays and the runs of the others go. Shortest runs
are also named backwards from each line, so that overlapping runs add up to the
whole of a longer repeated passage, to its last line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.common import cut_lineage, join_hot_keys, set_aside

WORD = r"[^\x20\x09-\x0D]+"


def name_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """For each place in ``ids``, the shortest run from there with ``min_words`` words.

    Adds ``run``, an array of the run's last place and its name. A run that the
    document ends before has a last place beyond the end.
    """
    sizes = [1]
    while 2 * sizes[-1] < min_words:  # every line has a word, so no run is longer
        sizes.append(2 * sizes[-1])
    rows = lines.withColumns({"_ids1": F.col("ids"), "_words1": F.col("words")})
    for half in sizes[:-1]:
        rows = rows.withColumns(
            {
                f"_ids{2 * half}": F.expr(
                    f"transform(_ids{half}, (x, i) -> xxhash64(x, get(_ids{half}, i + {half})))"
                ),
                f"_words{2 * half}": F.expr(
                    f"transform(_words{half}, (x, i) -> x + get(_words{half}, i + {half}))"
                ),
            }
        )
    run = "transform(ids, (x, i) -> struct(i AS last, 0 AS words, 0L AS name))"
    rows = rows.withColumn("run", F.expr(run))
    for size in reversed(sizes):  # take a block of lines if the run stays too short with it
        rows = rows.withColumn(
            "run",
            F.expr(
                f"""transform(run, r -> if(r.words + get(_words{size}, r.last) < {min_words},
                struct(r.last + {size} AS last, r.words + get(_words{size}, r.last) AS words,
                       xxhash64(r.name, get(_ids{size}, r.last)) AS name), r))"""
            ),
        )
    named = "transform(run, r -> struct(r.last AS last, xxhash64(r.name, get(ids, r.last)) AS name))"
    return rows.withColumn("run", F.expr(named)).select(*lines.columns, "run")


def line_ids(text: str) -> dict[str, Column]:
    """Line numbers, ids and word counts of the lines that hold a word."""
    return {
        "_lines": F.split(F.col(text), "\n", -1),
        "_counts": F.expr(f"transform(_lines, l -> regexp_count(l, r'{WORD}'))"),
        "numbers": F.expr("filter(sequence(0, size(_lines) - 1), i -> _counts[i] > 0)"),
        "ids": F.expr("transform(numbers, i -> xxhash64(trim(_lines[i])))"),
        "words": F.expr("transform(numbers, i -> _counts[i])"),
    }


def identity(text: str, key: str) -> Column:
    """Tells documents apart: rows with one key but different texts are different ones."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))


def repeated_spans(documents: DataFrame, text: str, key: str, min_words: int) -> DataFrame:
    """``first`` and ``last`` line of every run that an earlier copy makes superfluous."""
    lines = documents.select(identity(text, key).alias("doc"), text).filter(F.col(text).isNotNull())
    for name, column in line_ids(text).items():
        lines = lines.withColumn(name, column)
    lines = cut_lineage(lines.select("doc", "numbers", "ids", "words"))  # texts are read once
    forwards = name_runs(lines, min_words).select(
        "doc",
        F.inline(
            F.expr(
                """transform(filter(transform(run, (r, i) -> struct(i, r)), x -> x.r.last < size(ids)),
                x -> struct(x.r.name AS name, numbers[x.i] AS first, numbers[x.r.last] AS last))"""
            )
        ),
    )
    mirrored = lines.select(
        "doc", *[F.reverse(c).alias(c) for c in ("numbers", "ids", "words")]
    )
    backwards = name_runs(mirrored, min_words).select(
        "doc",
        F.inline(
            F.expr(
                """transform(filter(transform(run, (r, i) -> struct(i, r)), x -> x.r.last < size(ids)),
                x -> struct(~x.r.name AS name, numbers[x.r.last] AS first, numbers[x.i] AS last))"""
            )
        ),
    )
    runs = forwards.union(backwards)
    firsts = (
        runs.groupBy("name")
        .agg(F.min(F.struct("doc", "first", "last")).alias("kept"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    copies = join_hot_keys(runs, firsts, "name", salt_by=("doc", "first"), salts=8)
    same = F.col("doc").eqNullSafe(F.col("kept.doc"))
    spans = copies.select(
        "doc",
        # A run that overlaps its own first copy goes only from that copy's end on.
        F.when(same, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first")).alias("first"),
        "last",
    )
    return spans.filter("first <= last")


def merged(spans: str) -> Column:
    """Sorted spans with those that overlap or touch made one."""
    return F.expr(
        f"""aggregate(array_sort({spans}), cast(array() AS array<struct<first: int, last: int>>),
        (done, s) -> CASE
            WHEN size(done) > 0 AND s.last <= element_at(done, -1).last THEN done
            WHEN size(done) > 0 AND s.first <= element_at(done, -1).last + 1 THEN
                concat(slice(done, 1, size(done) - 1),
                       array(struct(element_at(done, -1).first AS first, s.last AS last)))
            ELSE concat(done, array(s)) END)"""
    )


def delete_repeated_lines(
    documents: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = 50
) -> DataFrame:
    """Delete runs of lines with ``min_words`` words or more that an earlier document holds.

    Earlier means a lower ``key``, or a lower line of the same document. Lines are
    compared without the spaces around them; lines without words are skipped over
    and go only inside a deleted run. Returns all rows with the new text and
    ``deleted_spans``, the first and last numbers (from 0) of the deleted lines, null
    if none were. Null texts stay null. Rows that repeat a key and a text are
    one document and are treated alike; rows that repeat only a key are documents of
    their own, in an order that reruns keep. A null key counts as the lowest, and no rows
    give none. A column named ``deleted_spans`` is replaced.
    """
    documents, names = set_aside(documents.drop("deleted_spans"), (text, key))
    spans = repeated_spans(documents, text, key, min_words).groupBy("doc").agg(
        F.collect_set(F.struct("first", "last")).alias("_spans")
    )
    spans = cut_lineage(spans.select("doc", merged("_spans").alias("deleted_spans")))
    rows = documents.withColumn("doc", identity(text, key)).join(spans, "doc", "left")
    left_over = F.expr(
        f"""array_join(filter(split({text}, '\\n', -1),
        (l, i) -> NOT exists(deleted_spans, s -> i BETWEEN s.first AND s.last)), '\\n')"""
    )
    new_text = F.when(F.col("deleted_spans").isNull(), F.col(text)).otherwise(left_over)
    columns = [new_text.alias(c) if c == text else F.col(c) for c in documents.columns]
    return rows.select(*columns, "deleted_spans").withColumnsRenamed(names)
