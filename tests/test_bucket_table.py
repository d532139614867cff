"""Merges into keyed tables touch only the buckets that change."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelmatch.plans.ratings import merge_latest
from reelmatch.sources.bucket_table import BucketTable
from reelmatch.sources.tables import read_movies, read_ratings
from reelmatch.streaming.jobs import merge_catalog

KEYS = ["user_id", "movie_id"]


def test_a_small_merge_leaves_other_buckets_alone(spark, sf001, tmp_path):
    feed, root = read_ratings(spark, sf001), str(tmp_path)
    merge_latest(spark, feed, root, "all")
    before = BucketTable(spark, root, KEYS)
    pair = before.read("current").orderBy(*KEYS).first()
    later = feed.where((F.col("user_id") == pair.user_id) & (F.col("movie_id") == pair.movie_id)).limit(1).select(
        *KEYS, F.lit(0.5).alias("rating"), F.lit(4_000_000_000).alias("rated_epoch"), "received_at"
    )
    rows = {tuple(row[:2]): row for row in merge_latest(spark, later, root, "later").collect()}
    assert rows[tuple(pair[:2])].rating == 0.5
    assert rows[tuple(pair[:2])].n_versions == pair.n_versions + 1
    after = BucketTable(spark, root, KEYS)
    changed = set(after.files) ^ set(before.files)
    assert {files.bucket for files in changed} == before.touched(later)

    merge_latest(spark, later, root, "later")
    merge_latest(spark, feed, root, "all")
    assert BucketTable(spark, root, KEYS).version == after.version


def test_feeds_without_valid_rows(spark, sf001, tmp_path):
    none = read_ratings(spark, sf001).where("rating is null")
    assert merge_latest(spark, none, str(tmp_path), "none").count() == 0


def test_catalog_merges_keep_the_first_line_per_title(spark, tmp_path):
    def merge(*rows):
        merge_catalog(spark, spark.createDataFrame(rows, read_schema), str(tmp_path))
        table = BucketTable(spark, str(tmp_path), ["title"])
        return sorted(tuple(row) for row in table.read("catalog").collect()), table.version

    read_schema = "line_no long, movie_id long, title string, genres string"
    assert merge((5, 50, "a", "x"), (7, 70, "b", "-"), (8, 80, None, "x")) == ([(5, 50, "a", "x")], 0)
    assert merge((6, 60, "a", "y")) == ([(5, 50, "a", "x")], 0)
    both = [(3, 30, "a", "z"), (9, 90, "b", "y")]
    assert merge(*both) == (both, 1)
    assert merge(*both) == (both, 1)


def test_catalog_merged_in_parts_equals_one_merge(spark, sf001, tmp_path):
    movies = read_movies(spark, sf001)
    for odd in (1, 0):
        merge_catalog(spark, movies.where(F.col("line_no") % 2 == odd), f"{tmp_path}/parts")
    merge_catalog(spark, movies, f"{tmp_path}/whole")
    parts, whole = (BucketTable(spark, f"{tmp_path}/{name}", ["title"]).read("catalog") for name in ("parts", "whole"))
    assert sorted(map(repr, parts.collect())) == sorted(map(repr, whole.collect()))
