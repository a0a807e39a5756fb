"""Language-model scoring by cross-entropy difference.

Two models predict each word of a text from the one before it. One is trained on
target text, the other on the whole corpus; vocabulary, order and smoothing are
the same. A text that the target model predicts better than the corpus model, per
word, resembles the target.

Texts are split into two halves by their hash, and each text is scored by models of
the half it isn't in. Else a target text would seem likely just because the target
model has seen it. Copies of a text are in the same half.

The counts are tables that grow with the corpus. What a model says about a text is a
sum of terms, one for each word and one for each pair of words, so scoring is a join
of the pairs in the texts with the table. Pairs and words that are so common that
their number is bounded are looked up before the join, which leaves no hot keys.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.common import join_hot_keys
from tablewright.session import shared_dir

# Scripts written without spaces, where each character counts as a word.
UNSPACED = "฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff"
MARKS = r"!-/:-@\[-`{-~¡-¿‐-⁯　-〿＀-／"
WORD = re.compile(rf"[^\s{MARKS}{UNSPACED}]+|\S")
EDGE = 1  # stands before the first word and behind the last
PRIOR = 20.0  # how many occurrences of a word the chances without context count as
MAX_CACHED_WORDS = 500_000
BLOCK = 1 << 21  # pairs added up at once
COMMON_NGRAMS, COMMON_WORDS = 1 << 18, 1 << 14  # no more than so many can be common

COUNTS_TYPE = "half int, ngram long, word long, in_target long, in_corpus long"
FOUND_TYPE = "text_hash long, ngram long, times int"
SUMS_TYPE = T.StructType([T.StructField(c, T.DoubleType()) for c in ("words", "target", "corpus")])
LOSSES = ("target_loss", "corpus_loss", "lm_score")


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        digest = hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest()
        self[word] = found = int.from_bytes(digest, "little", signed=True)
        return found


def word_key(words, half):
    """Word hashes as n-grams of one half; takes numbers, arrays and columns."""
    return words ^ (half + 2)


def pair_ngrams(text: str, half: int, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of neighbours in a text, as n-grams of one half, and their second words."""
    found = WORD.findall(text)
    words = np.full(len(found) + 2, EDGE, np.int64)
    words[1:-1] = np.fromiter(map(hashes.__getitem__, found), np.int64, len(found))
    mixed = words[:-1] * np.int64(6364136223846793005 + 2 * half)
    return mixed ^ (mixed >> 29) ^ words[1:], words[1:]


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the pairs in one task's texts, in target texts and in all, block by block."""
    hashes = WordHashes()
    waiting: dict[int, list] = {0: [], 1: []}

    def add_up(half: int) -> pa.RecordBatch:
        ngrams, words, target = (np.concatenate(x) for x in zip(*waiting[half]))
        waiting[half].clear()
        order = np.argsort(ngrams)
        ngrams, words, target = ngrams[order], words[order], target[order]
        at = np.flatnonzero(np.r_[True, ngrams[1:] != ngrams[:-1]])
        columns = [
            np.full(len(at), half, np.int32), ngrams[at], words[at],
            np.add.reduceat(target, at, dtype=np.int64), np.diff(np.r_[at, len(ngrams)]),
        ]
        names = ["half", "ngram", "word", "in_target", "in_corpus"]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    held = [0, 0]
    for batch in batches:
        for text, text_hash, target in zip(*(batch.column(k).to_pylist() for k in range(3))):
            half = text_hash & 1
            ngrams, words = pair_ngrams(text, half, hashes)
            waiting[half].append((ngrams, words, np.full(len(ngrams), bool(target))))
            held[half] += len(ngrams)
            if held[half] > BLOCK:
                yield add_up(half)
                held[half] = 0
    for half in (0, 1):
        if waiting[half]:
            yield add_up(half)


@dataclass
class Models:
    """Counts of both models, each for two halves of the corpus."""

    pairs: DataFrame  # half, ngram, word, in_target, in_corpus
    words: DataFrame  # half, word, in_target, in_corpus
    totals: dict[int, dict[str, tuple[int, int]]]  # by half and model: occurrences and kinds
    vocabulary: int  # words of both halves

    def by_half(self, value) -> Column:
        return F.when(F.col("half") == 0, F.lit(value(0))).otherwise(F.lit(value(1)))

    def unknown(self, half: int, model: str) -> float:
        """Chance of a word that the corpus doesn't hold."""
        n, kinds = self.totals[half][model]
        return max(1, kinds) / (self.vocabulary + 1) / (n + max(1, kinds))

    def chance(self, model: str) -> Column:
        """Chance of a word without context (Witten and Bell), from its count."""
        rest = self.by_half(lambda half: self.unknown(half, model))
        size = self.by_half(lambda half: float(sum(self.totals[half][model]) or 1))
        return F.col(model) / size + rest

    def is_common(self, limit: int) -> Column:
        return F.col("in_corpus") * limit >= self.by_half(lambda h: self.totals[h]["in_corpus"][0])

    def word_terms(self) -> DataFrame:
        """Bits that each word adds over an unknown one: as a word, and as the context of the next."""
        terms = [
            (
                F.log2(self.by_half(lambda half, m=m: self.unknown(half, m)) / self.chance(m))
                + F.log2(1 + F.col(m) / PRIOR)
            ).alias(m[3:])
            for m in ("in_target", "in_corpus")
        ]
        ngram = F.col("word").bitwiseXOR((F.col("half") + 2).cast("long"))
        return self.words.select(
            ngram.alias("ngram"), *terms, self.is_common(COMMON_NGRAMS).alias("common")
        )

    def pair_terms(self, pairs: DataFrame) -> DataFrame:
        """Bits that each pair adds over its words; below 0, as a known pair is likelier."""
        chances = self.words.select(
            "half", "word", self.is_common(COMMON_WORDS).alias("_common"),
            self.chance("in_target").alias("_target"), self.chance("in_corpus").alias("_corpus"),
        )
        common, rare = F.broadcast(chances.filter("_common")), chances.filter("NOT _common")
        on = ["half", "word"]
        joined = pairs.join(common, on).unionByName(
            pairs.join(common.select(*on), on, "left_anti").join(rare, on)
        )
        return joined.select(
            "ngram",
            (-F.log2(1 + F.col("in_target") / (PRIOR * F.col("_target")))).alias("target"),
            (-F.log2(1 + F.col("in_corpus") / (PRIOR * F.col("_corpus")))).alias("corpus"),
        )


def train_models(documents: DataFrame, text: str = "text", is_target: str = "is_target") -> Models:
    """Count words and pairs of words for the target model and the corpus model.

    Every text counts for the corpus, and those with a true ``is_target`` for the
    target too. The counts are written to a new folder below the shared one.
    """
    spark = documents.sparkSession
    folder = f"{shared_dir(spark)}/language_models/{uuid.uuid4().hex}"
    rows = documents.filter(F.length(text) > 0).select(
        F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"), F.col(is_target)
    )
    sums = [F.sum(c).alias(c) for c in ("in_target", "in_corpus")]
    counted = rows.mapInArrow(count_pairs, COUNTS_TYPE).groupBy("half", "ngram", "word").agg(*sums)
    counted.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    pairs.groupBy("half", "word").agg(*sums).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    totals = {half: {"in_target": (0, 0), "in_corpus": (0, 0)} for half in (0, 1)}
    kinds = F.count_if(F.col("in_target") > 0).alias("kinds")
    for row in words.groupBy("half").agg(*sums, kinds, F.count("*").alias("all_kinds")).collect():
        totals[row["half"]] = {
            "in_target": (row["in_target"], row["kinds"]),
            "in_corpus": (row["in_corpus"], row["all_kinds"]),
        }
    return Models(pairs, words, totals, words.select("word").distinct().count())


def known(table: np.ndarray, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where n-grams would stand in a sorted table, and whether they are there."""
    at = np.minimum(np.searchsorted(table, ngrams), len(table) - 1)
    return at, table[at] == ngrams


def score_texts(documents: DataFrame, models: Models, text: str = "text") -> DataFrame:
    """Add each text's mean bits per word under both models and their difference.

    ``lm_score`` is ``corpus_loss`` less ``target_loss``: above 0, the text is more
    like the target than like the corpus. The end of a text counts as a word. Null
    and empty texts get 0 for all three. Columns with the new names are replaced;
    all rows and other columns stay.
    """
    spark = documents.sparkSession
    word_terms = models.word_terms()
    frequent = models.pairs.filter(models.is_common(COMMON_NGRAMS))
    common = (
        word_terms.filter("common").drop("common").unionByName(models.pair_terms(frequent))
    ).toArrow().sort_by("ngram")
    # A last row that adds nothing keeps the table from being empty.
    ngrams = np.r_[common["ngram"].to_numpy(), np.iinfo(np.int64).max]
    terms = np.c_[np.r_[common["target"].to_numpy(), 0.0], np.r_[common["corpus"].to_numpy(), 0.0]]
    shared = spark.sparkContext.broadcast((ngrams, terms))

    def text_ngrams(value: str, text_hash: int, hashes: WordHashes) -> np.ndarray:
        """All n-grams of a text, as the half that it isn't in has them."""
        half = 1 - (text_hash & 1)
        pairs, words = pair_ngrams(value, half, hashes)
        return np.r_[pairs, word_key(words, half)]

    def rare_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hashes = shared.value[0], WordHashes()
        for batch in batches:
            for value, text_hash in zip(*(batch.column(k).to_pylist() for k in range(2))):
                found = text_ngrams(value, text_hash, hashes)
                rare, times = np.unique(found[~known(table, found)[1]], return_counts=True)
                columns = [np.full(len(rare), text_hash), rare, times.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in columns], names=["text_hash", "ngram", "times"]
                )

    hashes = WordHashes()

    @F.arrow_udf(SUMS_TYPE)
    def common_sums(texts: pa.Array, text_hashes: pa.Array) -> pa.Array:
        table, terms = shared.value
        sums = np.zeros((3, len(texts)))
        for k, (value, text_hash) in enumerate(zip(texts.to_pylist(), text_hashes.to_pylist())):
            if value:
                found = text_ngrams(value, text_hash, hashes)
                at, there = known(table, found)
                sums[0, k] = len(found) // 2
                sums[1:, k] = terms[at[there]].sum(axis=0)
        return pa.StructArray.from_arrays([pa.array(s) for s in sums], SUMS_TYPE.names)

    rest = word_terms.filter("NOT common").drop("common").unionByName(
        models.pair_terms(models.pairs.filter(~models.is_common(COMMON_NGRAMS)))
    )
    rows = documents.filter(F.length(text) > 0).select(text, F.xxhash64(text))
    # Copies of a text add up to as many times its sum, so the number of copies is divided out.
    copies = rows.groupBy(F.col(rows.columns[1]).alias("_hash")).agg(F.count("*").alias("_copies"))
    rare_sums = (
        rows.mapInArrow(rare_ngrams, FOUND_TYPE)
        .join(rest, "ngram")
        .groupBy(F.col("text_hash").alias("_hash"))
        .agg(*(F.sum(F.col("times") * F.col(m)).alias(f"_{m}") for m in ("target", "corpus")))
        .join(copies, "_hash")
    )
    others = [c for c in documents.columns if c not in LOSSES or c == text]
    hashed = documents.select(*others, F.xxhash64(text).alias("_hash"))
    summed = hashed.withColumn("_sums", common_sums(F.col(text), F.col("_hash")))
    joined = join_hot_keys(summed, rare_sums, "_hash", "left")
    half = 1 - F.col("_hash").bitwiseAND(F.lit(1))
    losses = {}
    for m in ("target", "corpus"):
        unknown = [float(-np.log2(models.unknown(h, f"in_{m}"))) for h in (0, 1)]
        total = F.col(f"_sums.{m}") + F.coalesce(F.col(f"_{m}") / F.col("_copies"), F.lit(0.0))
        base = F.when(half == 0, F.lit(unknown[0])).otherwise(F.lit(unknown[1]))
        loss = base + total / F.col("_sums.words")
        losses[m] = F.when(F.col("_sums.words") > 0, loss).otherwise(F.lit(0.0))
    return joined.select(
        *others,
        losses["target"].alias("target_loss"),
        losses["corpus"].alias("corpus_loss"),
        (losses["corpus"] - losses["target"]).alias("lm_score"),
    )
