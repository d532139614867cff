"""Selecting documents that resemble a target set, by importance resampling.

Two generative models of hashed word unigrams and bigrams are counted: one over
target documents (a bounded sample, if there are many), one over all documents.  A
document's weight is the mean log ratio of the two per n-gram, times
``SHARPNESS``.  Adding Gumbel noise and keeping the largest sums draws
documents without replacement in proportion to their weights.

The noise is a hash of doc_id, so a run can be repeated.  A null or empty text
has weight zero.  Ties are broken by doc_id, and every row is ranked on its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.llm.tables import checkpointed, read_corpus_table, ship_package
from reelmatch.operators.ordering import with_row_index

BUCKETS = 1 << 16
SHARPNESS = 10.0
KEPT_SHARE = 0.8
SEED = 17
# The target model is counted over so many target documents at most, chosen by a hash
# of their ids.  All documents are weighted and ranked, and all count in the other model.
TARGET_DOCUMENTS = 100_000


def ngram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of a text's lower-cased words and of its pairs of neighbours."""
    words = (text or "").lower().encode().split()
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    pairs = (hashes[:-1] * np.uint32(0x9E3779B1)) ^ hashes[1:]
    return np.concatenate([hashes, pairs * np.uint32(0x85EBCA6B) >> np.uint32(3)]) % BUCKETS


def ngram_counts(rows: DataFrame) -> np.ndarray:
    """Counts per bucket over all rows and over those with ``is_target``, as two arrays."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for frame in frames:
            for text, is_target in zip(frame["text"], frame["is_target"], strict=True):
                found = np.bincount(ngram_buckets(text), minlength=BUCKETS)
                counts[0] += found
                if is_target:
                    counts[1] += found
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": counts[0], "n_target": counts[1]})

    found = rows.mapInPandas(count, "bucket int, n long, n_target long").groupBy("bucket").sum("n", "n_target")
    table = np.zeros((2, BUCKETS), np.int64)
    for bucket, n, n_target in found.toPandas().itertuples(index=False):
        table[:, bucket] = n, n_target
    return table


def resample(docs: DataFrame, target_ids: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """doc_id, weight, place (1 is drawn first) and kept for every row of ``docs``.

    ``target_ids`` holds the doc_id of the target documents, of which
    ``TARGET_DOCUMENTS`` at most are used.  The first ``kept_share`` of all
    rows are kept.
    """
    ship_package(docs.sparkSession)
    ids = target_ids.select(F.col("doc_id").alias("target_id")).distinct()
    chosen = ids.orderBy(F.xxhash64("target_id", F.lit(SEED)), "target_id").limit(TARGET_DOCUMENTS)
    texts = docs.select("doc_id", "text")
    rows = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("target_id"), "left").select(
        "text", F.col("target_id").isNotNull().alias("is_target")
    )
    smoothed = ngram_counts(rows) + 1.0
    chances = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    shared = docs.sparkSession.sparkContext.broadcast(SHARPNESS * (chances[1] - chances[0]))

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ratios = shared.value
        for frame in frames:
            found = map(ngram_buckets, frame.pop("text"))
            yield frame.assign(weight=[float(ratios[b].mean()) if len(b) else 0.0 for b in found])

    # A uniform number in (0, 1) from 52 bits of a hash of the id.
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 12) + 0.5) / float(1 << 52)
    weighted = texts.mapInPandas(weigh, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, weight double")
    drawn = checkpointed(weighted.withColumn("draw", F.col("weight") - F.log(-F.log(uniform))))
    ranked = with_row_index(drawn, [F.desc("draw"), "doc_id"], "before", size_col="rows")
    return ranked.select(
        "doc_id",
        "weight",
        (F.col("before") + 1).alias("place"),
        (F.col("before") < kept_share * F.col("rows")).alias("kept"),
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw documents that resemble those labelled as good and not toxic."""
    good = read_corpus_table(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return resample(read_corpus_table(spark, folder, "documents"), good)
