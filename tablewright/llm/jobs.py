"""Corpus jobs over the tables of one folder, each a function of ``(spark, data_dir)``.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic) and ``pages`` (page_id, url) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (
    best_fit_packing,
    fingerprints,
    language_id,
    line_dedup,
    lm_scoring,
    near_duplicates,
    quality_rules,
    source_mixing,
    token_alignment,
    toxicity,
    url_filters,
)
from tablewright.llm.common import crc32_remainder

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, failed rules and the verdict on every document."""
    return quality_rules.quality_verdicts(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 1024 tokens."""
    return best_fit_packing.pack_documents(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


def repeated_lines_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines, of 50 words or more, that an earlier one holds."""
    return line_dedup.delete_repeated_lines(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of those with a known one.

    ``held_out`` marks the quarter that nothing was learnt from.
    """
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    documents = documents.withColumn("held_out", crc32_remainder("doc_id", 4) == 2)
    model = language_id.train_language_model(documents.filter(~F.col("held_out")))
    predicted = language_id.predict_language(documents.drop("lang"), model)
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from two thirds of the labelled ones.

    ``held_out`` marks the third that nothing was learnt from.
    """
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = crc32_remainder("doc_id", 3) == 1
    labels = table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.train_toxicity_model(documents, labels)
    scored = toxicity.score_toxicity(documents.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    return source_mixing.mix_shares(
        table(spark, data_dir, "documents").select("doc_id", "text", "source")
    ).drop("source")


def near_duplicates_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more every document is like the ones labelled good than like the whole corpus."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    good = table(spark, data_dir, "labels").filter("quality = 1").select("doc_id").distinct()
    marked = documents.join(good.withColumn("is_target", F.lit(True)), "doc_id", "left")
    return lm_scoring.score_texts(documents, lm_scoring.train_models(marked)).drop("text")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how much these share."""
    return fingerprints.fingerprint_edits(table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie to each other in every document, with a digest of the groups."""
    aligned = token_alignment.align_texts(table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.add_agreement(aligned.withColumn("groups_sha256", digest).drop("groups"))
