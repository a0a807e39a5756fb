"""Groups the spellings of a word by walking a trie of all words, one level at a time.

The trie is a table of edges (node, letter), a node being the letters read so far. A
state of the walk pairs two nodes that are one edit apart: the words below the first are
being read, the second is where the trie stands after that edit. All words with the same
beginning share their states, so the walk starts at every place where the trie branches,
and each pass moves all states down by one letter that both of their nodes go on with.
States that reach the end of a word on both sides are neighbours. No pass compares words
with each other, and a node has at most as many edges as there are letters.

Counted words and links stay tables. Null words are left out; a table without words, or
without frequent ones, gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.common import cut_lineage

LETTER_RUN = r"([A-Za-zÀ-ÿ]+)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD_END = "\n"
# Words from this length on are too deep for the trie. One edit leaves one half of them
# alone, which finds their neighbours.
LONG_WORD = 63


def letter_runs(docs: DataFrame, text: str = "text", out: str = "word") -> DataFrame:
    """``docs`` with one row for each run of letters in ``text``, A-Z in lower case.

    ``text`` gives way to ``out``. Texts that are null or without letters give no row.
    """
    lowered = F.translate(text, CAPITALS, CAPITALS.lower())
    kept = [c for c in docs.columns if c not in (text, out)]
    return docs.select(*kept, F.explode(F.regexp_extract_all(lowered, F.lit(LETTER_RUN), 1)).alias(out))


def count_words(words: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and its number of rows ``n``, for words long and frequent enough."""
    counts = words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.filter(F.col("n") >= least_count)


def trie_edges(words: DataFrame) -> DataFrame:
    """The edges (node, letter) of the trie of ``word``; a word's last edge is ``WORD_END``."""
    closed = words.select(F.concat("word", F.lit(WORD_END)).alias("word"))
    place = F.explode(F.sequence(F.lit(1), F.length("word"))).alias("place")
    return (
        closed.select("word", place)
        .select(F.expr("left(word, place - 1)").alias("node"), F.expr("substr(word, place, 1)").alias("letter"))
        .distinct()
    )


def one_edit_states(edges: DataFrame) -> DataFrame:
    """Where the walk starts: pairs of nodes that differ by one replaced or one added letter."""
    letters = edges.filter(F.col("letter") != WORD_END)
    other = letters.withColumnRenamed("letter", "other")
    replaced = letters.join(other, "node").filter("letter < other")
    return replaced.select(
        F.concat("node", "letter").alias("node"), F.concat("node", "other").alias("edited")
    ).union(letters.select("node", F.concat("node", "letter")))


def trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of different ``word`` values that are one edit apart, each pair once."""
    edges = cut_lineage(trie_edges(words))
    edited_edges = edges.withColumnRenamed("node", "edited")
    states, found = one_edit_states(edges), []
    while True:
        moved = cut_lineage(states.join(edges, "node").join(edited_edges, ["edited", "letter"]))
        found.append(moved.filter(F.col("letter") == WORD_END).select("node", "edited"))
        open_states = moved.filter(F.col("letter") != WORD_END)
        if open_states.isEmpty():
            # A letter added to a run of equal ones is found once for each place in the run.
            return reduce(DataFrame.union, found).toDF("a", "b").distinct()
        states = open_states.select(
            F.concat("node", "letter").alias("node"), F.concat("edited", "letter").alias("edited")
        )


def long_neighbours(words: DataFrame) -> DataFrame:
    """The same pairs for words of ``LONG_WORD`` letters or more, by the half that an edit leaves alone."""
    halves = "array('<' || left(word, least div 2), '>' || right(word, least div 2))"
    keyed = words.select("word", F.explode(F.expr("array(length(word), length(word) - 1)")).alias("least"))
    keyed = keyed.select("word", "least", F.explode(F.expr(halves)).alias("half"))
    pairs = keyed.withColumnRenamed("word", "a").join(keyed.withColumnRenamed("word", "b"), ["least", "half"])
    return pairs.filter("a < b").filter(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each round doubles the steps taken.

    A form is several times as frequent as its word, so chains are short and without loops.
    """
    roots = cut_lineage(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut_lineage(roots.join(onward, "root").select("word", "root", "next"))
        roots = further.select("word", F.col("next").alias("root"))
        if further.filter("root != next").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, times: int = 5) -> DataFrame:
    """The form that each word is likely a variant of, and the root of its chain of forms.

    ``counts`` holds each ``word`` once with its count ``n``. Two words are near if one
    inserted, deleted or replaced letter turns one into the other. A word's ``form`` is its
    most frequent near word (the first in binary order on ties) if that is at least
    ``times`` as frequent, else null; ``form_n`` is its count and ``n_near`` the number of
    near words. Other columns of ``counts`` are left out.
    """
    counts = cut_lineage(counts.filter("word IS NOT NULL").select("word", "n"))
    short = counts.filter(F.length("word") <= LONG_WORD + 1)
    pairs = trie_neighbours(short).union(long_neighbours(counts.filter(F.length("word") >= LONG_WORD)))
    both_ways = pairs.select("a", "b").union(pairs.select("b", "a")).distinct().toDF("word", "near")
    near_counts = counts.toDF("near", "near_n")
    best: Column = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near")))
    near = both_ways.join(near_counts, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), best.alias("best")
    )
    frequent = -F.col("best.minus_n") >= times * F.col("n")
    forms = cut_lineage(
        counts.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.minus_n")).alias("form_n"),
        )
    )
    return forms.join(follow_forms(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
