"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written and read again before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotide.llm import exact_copies, jobs, language_id, simhash
from thermotide.llm.staging import stage

# Log-probability per character in the likeliest language below which a document is rejected.
# Ordinary texts have about -2 and single rare words about -5; letters that no language uses have -12 to -18.
MIN_LANGUAGE_FIT = -10.0


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those that fit none of the learned languages.

    A text that fits several languages alike stays.  If no document has a
    language to learn from, all documents with a letter stay.
    """
    model = jobs.learned_model(spark, docs)
    return docs.where(language_id.language_fit(F.col("text"), model) >= MIN_LANGUAGE_FIT)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.without_near_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences; the ids of each piece come with it."""
    return jobs.packed(spark, docs)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
