"""Prepares a table of documents for language-model training, stage by stage.

Each stage takes what the one before it kept.  The result of every stage is written
to the shared work folder and read again, so a lost executor never repeats more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import decontamination, language, near_duplicates, packing, secrets
from churnlens.llm.tables import read_table, stored


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose text is in no language: null, empty, or without a letter.

    If no document says its language, none can be told apart, and every text with a letter stays.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(language.has_letter(spark)(F.col("text")))
    found = language.with_language(docs, model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return near_duplicates.keep_one_per_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that share a passage with a benchmark item."""
    return decontamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces secrets inside the texts by a placeholder; every document stays."""
    cleaned = secrets.without_secrets(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", with_known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline_{name.replace(' ', '_')}")
    return docs
