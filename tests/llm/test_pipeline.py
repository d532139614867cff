"""The corpus pipeline and its exact deduplication on small tables.  All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from reelmatch.llm import exact_dedup, resampling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_columns_of_any_name_survive_deduplication(spark):
    names = ["row_id", "ROW_DIGEST", "row_place", "frequent_digest", "document"]
    rows = [(1, "a b", *"vwxyz"), (2, "A b", *"VWXYZ"), (2, "A b", *"VWXYZ"), (None, None, *"12345"), (3, "", *"67890")]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted([rows[1], rows[4]])


def test_pipeline_keeps_one_clean_document_of_each_kind(spark, tmp_path):
    rng = random.Random(8)
    words = [a + b for a in ("ka", "lo", "mi", "ru", "te", "sa", "no") for b in ("n", "rt", "la", "", "mp", "sk", "vi")]
    prose = [" ".join(rng.choices(words, k=900)) for _ in range(30)]
    item = " ".join(rng.choices(words, k=30))
    near = prose[1].rsplit(" ", 1)[0] + " changed"
    texts = [*prose, prose[0], near, f"{prose[2][:80]} {item} {prose[3][:80]}"]
    rows = [(i, text, "xx", "s", len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Of equal texts the last row stays, of near copies the first.
    assert found == {*range(1, 30), 30}


def test_target_model_of_a_bounded_sample(spark, monkeypatch):
    monkeypatch.setattr(resampling, "TARGET_DOCUMENTS", 40)
    docs = spark.range(400).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "good plain words").otherwise("other noise here").alias("text")
    )
    found = resampling.resample(docs, docs.where("doc_id % 2 = 0"), kept_share=0.5)
    assert found.where("kept and doc_id % 2 = 0").count() >= 190
