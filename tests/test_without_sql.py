"""Queries whose result is not one fixed table: checked by round trips, brute force and bounds."""

from __future__ import annotations

import math
import os
import re
import shutil
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import assert_same, duck
from reelmatch.plans import catalog, profiles, ratings, recommend, shoppers
from reelmatch.sources.tables import read_movies, read_shoppers
from reelmatch.streaming import jobs as streaming


def _tokens(text):
    return re.findall(r"[^\W]{2,}", (text or "").lower()) if text else []


def _cosine(a, b):
    ca, cb = Counter(_tokens(a)), Counter(_tokens(b))
    dot = sum(ca[t] * cb[t] for t in ca)
    if dot == 0:
        return 0.0
    return math.sqrt(dot * dot / (sum(v * v for v in ca.values()) * sum(v * v for v in cb.values())))


def test_term_matrix_wide_round_trip(spark, sf001):
    wide = catalog.term_matrix_wide(spark, sf001)
    terms = [c for c in wide.columns if c.startswith("t_")]
    cells = {(r["line_no"], r["term"]): r["n"] for r in catalog.term_counts(spark, sf001).collect()}
    vocab = {r["term"] for r in catalog.vocabulary(spark, sf001).collect()}
    assert sorted(t[2:] for t in terms) == sorted(vocab)
    rows = wide.collect()
    assert len(rows) == catalog.tokenize_genres(spark, sf001).count()
    for row in rows:
        for t in terms:
            assert row[t] == cells.get((row["line_no"], t[2:]), 0)


def test_term_matrix_sample_is_seeded_and_exact(spark, sf001):
    first = catalog.term_matrix_sample(spark, sf001, 10, 22, seed=3).collect()
    again = catalog.term_matrix_sample(spark, sf001, 10, 22, seed=3).collect()
    assert sorted(first) == sorted(again)
    items = {r["line_no"] for r in first}
    terms = {r["term"] for r in first}
    assert len(items) == 10 and len(terms) == min(22, catalog.vocabulary(spark, sf001).count())
    assert len(first) == len(items) * len(terms)
    cells = {(r["line_no"], r["term"]): r["n"] for r in catalog.term_counts(spark, sf001).collect()}
    for r in first:
        assert r["n_count"] == cells.get((r["line_no"], r["term"]), 0)


def test_similarity_matrix_sample_matches_brute_force(spark, sf001):
    rows = recommend.similarity_matrix_sample(spark, sf001).collect()
    assert len(rows) == 100
    genres = {r["line_no"]: r["genres"] for r in read_movies(spark, sf001).collect()}
    for r in rows:
        assert r["col_genres"] == genres[r["col_line"]]
        assert r["score"] == pytest.approx(_cosine(genres[r["row_line"]], genres[r["col_line"]]), abs=1e-9)


def test_cosine_pairs_laws(spark, sf001):
    pairs = {(r["line_a"], r["line_b"]): r["score"] for r in recommend.cosine_pairs(spark, sf001).collect()}
    for (a, b), s in pairs.items():
        assert 0 < s <= 1 + 1e-12
        assert pairs[(b, a)] == pytest.approx(s, abs=1e-12)
        if a == b:
            assert s == pytest.approx(1.0)


def test_describe_numeric_approx_rank_bound(spark, sf01):
    con = duck(sf01)
    rows = profiles.describe_numeric_approx(spark, sf01).collect()
    assert {(r["table_name"], r["column_name"]) for r in rows} == {
        ("ratings", c) for c in ("user_id", "movie_id", "rating", "rated_epoch")
    } | {("shoppers", c) for c in ("shopper_id", "age", "income")}
    for r in rows:
        values = sorted(
            v for (v,) in con.execute(
                f"SELECT {r['column_name']}::DOUBLE FROM {r['table_name']} "
                f"WHERE {r['column_name']} IS NOT NULL AND NOT isnan({r['column_name']}::DOUBLE)"
            ).fetchall()
        )
        n = len(values)
        assert r["n"] == n
        assert r["mean"] == pytest.approx(sum(values) / n, rel=1e-9)
        for p, got in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            target = p * (n - 1)
            places = [i for i, v in enumerate(values) if v == got]
            assert places and min(abs(i - target) for i in places) <= 0.01 * n


def test_distinct_count_approx_within_five_percent(spark, sf01):
    con = duck(sf01)
    for r in profiles.distinct_count_approx(spark, sf01).collect():
        exact = con.execute(
            f"SELECT count(DISTINCT {r['column_name']}) FROM {r['table_name']}"
        ).fetchall()[0][0]
        assert abs(r["estimate"] - exact) <= 0.05 * exact


def test_purchase_classifier_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    model, metrics = shoppers.train(read_shoppers(spark, folder))
    m = metrics.collect()[0]
    assert m["held_out"] >= 1000 * 0.2 * 0.8
    assert m["accuracy"] >= m["majority_share"] + 0.05
    assert m["auc"] >= 0.68
    preds = shoppers.predict(model, read_shoppers(spark, folder))
    assert preds.count() == read_shoppers(spark, folder).count()
    assert preds.where(
        (F.col("p_yes") < 0) | (F.col("p_yes") > 1)
        | ((F.col("p_yes") >= 0.5) != (F.col("predicted") == "Yes"))
    ).count() == 0


def test_purchase_classifier_scores_every_row(spark, odd):
    out = shoppers.purchase_classifier(spark, odd)
    assert out.count() == read_shoppers(spark, odd).count()
    assert out.where(F.col("p_yes").isNull()).count() == 0


def _split_table(spark, folder, name, order_col, pieces, target):
    """Write ``name`` as ``pieces`` parquet files in ``target``, split along ``order_col``."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    tagged = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order_col)))
    for i in range(1, pieces + 1):
        tagged.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(f"{target}/p{i}")
    return [os.path.join(f"{target}/p{i}", f) for i in range(1, pieces + 1)
            for f in os.listdir(f"{target}/p{i}") if f.endswith(".parquet")]


def _stage(files, stage, picks):
    for i in picks:
        shutil.copy(files[i], os.path.join(stage, f"part-{i}.parquet"))


def test_request_stream_survives_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _split_table(spark, sf001, "title_requests", F.col("request_id").desc(), 4, f"{work}/src")
    stage = f"{work}/stage"
    os.makedirs(stage)
    out = f"{work}/out"
    _stage(files, stage, [2, 0])
    streaming.request_stream_recommend(spark, sf001, source=stage, out_root=out, max_files_per_trigger=1)
    _stage(files, stage, [3, 1])
    result = streaming.request_stream_recommend(spark, sf001, source=stage, out_root=out, max_files_per_trigger=1)
    assert_same(result, sf001, recommend.APP_RECOMMEND_REQUESTS_SQL)


def test_ratings_stream_survives_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _split_table(spark, sf001, "ratings", "received_at", 5, f"{work}/src")
    stage = f"{work}/stage"
    os.makedirs(stage)
    out = f"{work}/out"
    _stage(files, stage, [0, 1])
    streaming.ratings_stream_ingest(spark, sf001, source=stage, out_root=out, max_files_per_trigger=1)
    _stage(files, stage, [2, 3, 4])
    # A file delivered twice under another name must not repeat rows.
    shutil.copy(files[1], os.path.join(stage, "again.parquet"))
    result = streaming.ratings_stream_ingest(spark, sf001, source=stage, out_root=out, max_files_per_trigger=1)
    assert_same(result, sf001, ratings.RATINGS_INGEST_SQL)


def test_catalog_stream_takes_smaller_late_lines(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _split_table(spark, sf001, "movies", F.col("line_no").desc(), 3, f"{work}/src")
    stage = f"{work}/stage"
    os.makedirs(stage)
    out = f"{work}/out"
    _stage(files, stage, [0])
    streaming.catalog_stream_prepare(spark, sf001, source=stage, out_root=out, max_files_per_trigger=1)
    _stage(files, stage, [1, 2])
    result = streaming.catalog_stream_prepare(spark, sf001, source=stage, out_root=out, max_files_per_trigger=1)
    assert_same(result, sf001, catalog.CATALOG_STREAM_PREPARE_SQL)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_plans_have_no_cross_joins_or_column_functions_in_python(spark, sf001):
    for df in (
        recommend.recommend_all_lists(recommend.cleaned_vectors(spark, sf001)),
        recommend.recommend(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_ratings_upsert_is_idempotent_and_order_free(spark, sf001):
    feed = spark.read.parquet(os.path.join(sf001, "ratings.parquet"))
    want = sorted(ratings.merge_latest(spark, feed, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "all").collect())
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    late, early = feed.randomSplit([0.5, 0.5], seed=11)
    ratings.merge_latest(spark, late, root, "late")
    ratings.merge_latest(spark, early, root, "early")
    again = sorted(ratings.merge_latest(spark, early, root, "early").collect())
    assert again == want
    assert_same(ratings.merge_latest(spark, feed, root, "all"), sf001, ratings.RATINGS_UPSERT_LATEST_SQL)
