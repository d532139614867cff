"""From raw documents to token ids: identify, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, folder) and returns the documents that go on;
``folder`` holds the tables that a stage compares documents with.  The last
stage returns token ids instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmatch.llm import bpe, decontamination, exact_dedup, language, simhash
from reelmatch.llm.tables import read_corpus_table
from reelmatch.session import fresh_path


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that could be identified."""
    return language.drop_unidentified(docs)


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per text."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document per group of near copies."""
    return simhash.drop_near_copies(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return decontamination.drop_contaminated(docs, read_corpus_table(spark, folder, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return bpe.encode_documents(docs, bpe.read_ranks())


STAGES = [
    ("language identification", identified),
    ("exact deduplication", distinct),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", decontaminated),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
