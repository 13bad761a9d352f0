"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents that the one before it kept. What a
stage returns is written as Parquet and read again by the next. The last stage returns token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fxroll.llm import exact_dedup, jaccard_join, language_id, packing, secret_scan, tokens
from fxroll.session import materialize


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language; the languages are learned from the documents' own labels."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs.filter(~language_id.held_out())))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.drop_similar_documents(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a placeholder."""
    return secret_scan.redact_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as token sequences of equal length."""
    return packing.pack_documents(docs, tokens.tokenizer_path())


STAGES = [
    ("language_id", identified),
    ("exact_dedup", distinct_texts),
    ("near_dedup", distinct_contents),
    ("secret_scan", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
