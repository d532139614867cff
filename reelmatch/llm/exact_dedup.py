"""Exact deduplication of texts with a separate path for very frequent texts.

Two texts are equal when they are identical after lower-casing A-Z.  A text
that is repeated millions of times would send all its rows to one task, so
frequent digests are found first with a Misra-Gries sketch
(``approx_top_k``), counted exactly, and their winners broadcast: copies of
frequent texts are then settled where they are read.  Only the other rows,
and the winners themselves, are shuffled.  The sketch merely decides which
path a row takes; counts and winners are always exact.

A null text counts as empty.  Of equal texts the row with the largest doc_id
stays; null ids come last, and of rows with equal ids one stays.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmatch.llm.tables import checkpointed, read_corpus_table

# Digests broadcast at most, and counters in the sketch.  Every text that
# makes up more than a few ten-thousandths of all rows is among them.
FREQUENT = 1_000
COUNTERS = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of a text with A-Z lower-cased."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.sha2(folded, 256)


def frequent_winners(rows: DataFrame) -> DataFrame:
    """Exact size and largest id of the most frequent digests, FREQUENT rows at most.

    ``rows`` has ``row_id`` and ``row_digest``.
    """
    sketch = F.expr(f"approx_top_k(row_digest, {FREQUENT}, {COUNTERS})")
    candidates = rows.select(F.col("row_digest")).agg(sketch.alias("top")).select(
        F.explode("top.item").alias("row_digest")
    )
    return (
        rows.join(F.broadcast(candidates), "row_digest")
        .groupBy(F.col("row_digest").alias("frequent_digest"))
        .agg(F.max("row_id").alias("frequent_keep_id"), F.count("*").alias("frequent_size"))
    )


def _with_winners(rows: DataFrame, winners: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` with the frequent winners beside them, and which rows those settle."""
    joined = rows.join(
        F.broadcast(winners), F.col("row_digest") == F.col("frequent_digest"), "left"
    )
    settled = F.col("frequent_digest").isNotNull() & ~F.col("row_id").eqNullSafe(
        F.col("frequent_keep_id")
    )
    return joined, settled


def label_exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256."""
    rows = checkpointed(
        docs.select(F.col("doc_id").alias("row_id"), text_digest(F.col("text")).alias("row_digest"))
    )
    joined, settled = _with_winners(rows, checkpointed(frequent_winners(rows)))
    group = Window.partitionBy("row_digest")
    removed = joined.where(settled).select(
        F.col("row_id").alias("doc_id"),
        F.col("frequent_keep_id").alias("keep_id"),
        F.col("frequent_size").alias("group_size"),
        F.lit(False).alias("kept"),
        F.col("row_digest").alias("text_sha256"),
    )
    shuffled = joined.where(~settled).select(
        F.col("row_id").alias("doc_id"),
        F.max("row_id").over(group).alias("keep_id"),
        F.coalesce("frequent_size", F.count("*").over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.desc_nulls_last("row_id"))) == 1).alias("kept"),
        F.col("row_digest").alias("text_sha256"),
    )
    return removed.unionByName(shuffled)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text, columns unchanged whatever their names."""
    digest = text_digest(F.col("text"))
    keys = docs.select(F.col("doc_id").alias("row_id"), digest.alias("row_digest"))
    winners = frequent_winners(checkpointed(keys))
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("row_id"), digest.alias("row_digest"))
    joined, settled = _with_winners(rows, checkpointed(winners))
    order = Window.partitionBy("row_digest").orderBy(F.desc_nulls_last("row_id"))
    return (
        joined.where(~settled)
        .withColumn("row_place", F.row_number().over(order))
        .where(F.col("row_place") == 1)
        .select("document.*")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents: which row of each group stays, and its size."""
    return label_exact_copies(read_corpus_table(spark, folder, "documents"))
