"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger keeps what was
measured and one bit for each failed rule, so a new policy, or the question what
a single rule costs, needs only bit operations over the ledger and never the
texts again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_letters", "n_capitals",
)
MEASURES_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])

WHITE_SPACE = np.frombuffer(b" \t\n\v\f\r", np.uint8)
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


@dataclass(frozen=True)
class Rule:
    """A document fails the rule when ``fails``, an SQL condition on the measures, holds.

    ``bit`` is the rule's place in the ledger. It is never given to another rule.
    """

    name: str
    bit: int
    fails: str


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules: a document is kept if it passes all of them."""

    version: str
    rules: tuple[str, ...]


RULES = (
    Rule("few_words", 0, "n_words < 50"),
    Rule("repeated_words", 1, "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", 2, "10 * n_symbols > n_words"),
    Rule("capitals", 3, "2 * n_capitals > n_letters"),
    Rule("repeated_lines", 4, "2 * n_dup_lines > n_lines"),
    Rule("word_length", 5, "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("few_letters", 6, "10 * n_letters < 7 * word_chars"),
)
BASE_POLICY = Policy("base-1", ("few_words", "repeated_words"))
WEB_POLICY = Policy("web-1", tuple(rule.name for rule in RULES))


def repeated_words(words: list[bytes]) -> int:
    """Number of words that lie in a three-word window found twice or more."""
    n = len(words)
    if n < 4:
        return 0
    number = dict(zip(words, range(n)))  # a word's number is its last place
    ids = np.fromiter(map(number.__getitem__, words), np.int64, n)
    pairs = ids[:-1] * n + ids[1:]
    if n >= 1 << 21:  # three numbers no longer fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n + ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[starts + k] = True
    return int(covered.sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``; a null text has none of anything."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    characters = counts[:128].sum() + counts[192:].sum()
    capitals = counts[65:91].sum()
    return (
        len(words),
        int(characters - counts[WHITE_SPACE].sum()),
        int(counts[SYMBOLS].sum()),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        int(capitals + counts[97:123].sum() + counts[192:].sum()),
        int(capitals),
    )


@F.arrow_udf(MEASURES_TYPE)
def measure(texts: pa.Array) -> pa.Array:
    rows = [measure_text(text.as_py()) for text in texts]
    columns = zip(*rows) if rows else [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def build_ledger(
    documents: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """The documents without their text, with the measures and ``failed_rules``, a bit mask.

    Words are separated by ASCII white space. ``n_letters`` counts A-Z, a-z and
    every character beyond ASCII, ``n_capitals`` only A-Z. An empty or null text
    measures 0 throughout. Columns named like a measure are replaced. An empty
    table gives an empty ledger; repeated rows are judged each for itself.
    """
    clash = [c for c in documents.columns if c in (*MEASURES, "failed_rules") and c != text]
    rows = documents.drop(*clash).withColumn("_measured", measure(F.col(text))).drop(text)
    rows = rows.select("*", "_measured.*").drop("_measured")
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)) for r in rules]
    failed = F.lit(0).cast("long")
    for bit in bits:
        failed = failed.bitwiseOR(bit.cast("long"))
    return rows.withColumn("failed_rules", failed)


def mask_of(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    bits = {rule.name: 1 << rule.bit for rule in rules}
    return sum(bits[name] for name in set(names))


def passes(policy: Policy, rules: Sequence[Rule] = RULES) -> Column:
    """True for ledger rows that fail none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(mask_of(policy.rules, rules))) == 0


def ablation(ledger: DataFrame, policy: Policy, rules: Sequence[Rule] = RULES) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many only it rejects.

    Rows are first counted for each failure mask, of which there are at most two
    to the number of rules, however many documents there are.
    """
    mask = mask_of(policy.rules, rules)
    by_mask = ledger.groupBy(
        F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("failed")
    ).agg(F.count("*").alias("n"))
    listed = F.array(
        *[
            F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
            for r in rules
            if r.name in policy.rules
        ]
    )
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (
        by_mask.withColumn("r", F.explode(listed))
        .groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("fails"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias(
                "rejected_by_it_alone"
            ),
        )
    )


def quality_verdicts(documents: DataFrame, policy: Policy = WEB_POLICY) -> DataFrame:
    """Measures, failure bits and the verdicts of the base policy and of ``policy``."""
    ledger = build_ledger(documents.select("doc_id", "text"))
    return ledger.withColumns(
        {
            "base_failed": ~passes(BASE_POLICY),
            "kept": passes(BASE_POLICY) & passes(policy),
        }
    )
