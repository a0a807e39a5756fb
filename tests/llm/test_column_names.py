"""Columns that an operator doesn't know come back unchanged, whatever they are called."""

import pytest
from pyspark.sql import functions as F

from tablewright.llm import line_dedup, near_duplicates, source_mixing

# Names that the operators use inside.
NAMES = ["doc", "node", "passes", "_source", "_key", "buckets", "key", "run", "component", "cut_key", "_salt", "ids"]
OPERATORS = {
    "lines": (line_dedup.delete_repeated_lines, ["target", "component_id"]),
    "groups": (near_duplicates.near_duplicate_groups, ["target", "deleted_spans"]),
    "shares": (source_mixing.mix_shares, ["kept"]),
    "mix": (source_mixing.draw_mix, ["target", "size"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_other_columns_are_kept(spark, name):
    operator, more = OPERATORS[name]
    rows = [(i, f"some words of text {i // 2}", "ab"[i % 2]) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    names = NAMES + more
    docs = docs.withColumns({n: F.concat(F.lit(n), F.col("doc_id").cast("string")) for n in names})
    found = operator(docs).select("doc_id", *names).distinct().collect()
    assert len(found) >= 5
    assert all(row[n] == f"{n}{row.doc_id}" for row in found for n in names)


def test_two_texts_under_one_id_keep_their_own_lines(spark):
    passage = "\n".join(f"line {i} of a passage that is repeated" for i in range(10))
    own = "\n".join(f"line {i} that no other text has, long as it is" for i in range(12))
    docs = spark.createDataFrame([(1, passage), (2, own), (2, f"{passage}\nend"), (2, own)], "doc_id long, text string")
    found = sorted(row.text for row in line_dedup.delete_repeated_lines(docs).collect())
    assert found == sorted([passage, own, own, "end"])
