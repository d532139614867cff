"""Ratings feed jobs: ingest into a clean table, quarantine, and the current-ratings table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.operators import ratings as R
from reelmatch.session import fresh_path
from reelmatch.sources.bucket_table import BucketTable
from reelmatch.sources.tables import read_movies, read_ratings

_VALID_LIST = ", ".join(str(v) for v in R.VALID_RATINGS)

# Reference SQL (DuckDB dialect).
RATINGS_INGEST_SQL = f"""
SELECT DISTINCT user_id, movie_id, rating, to_timestamp(rated_epoch) AS rated_at, received_at
FROM ratings
WHERE rating IN ({_VALID_LIST}) AND rated_epoch IS NOT NULL
  AND movie_id IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL)
"""

RATINGS_QUARANTINE_SQL = f"""
SELECT user_id, movie_id, rating, rated_epoch, received_at, reason, count(*) AS copies FROM (
  SELECT *, CASE
      WHEN rating IS NULL THEN 'null_rating'
      WHEN rating NOT IN ({_VALID_LIST}) THEN 'bad_rating'
      WHEN rated_epoch IS NULL THEN 'null_time'
      WHEN movie_id NOT IN (SELECT movie_id FROM movies WHERE movie_id IS NOT NULL) THEN 'unknown_movie'
    END AS reason
  FROM ratings)
WHERE reason IS NOT NULL
GROUP BY user_id, movie_id, rating, rated_epoch, received_at, reason
"""

RATINGS_UPSERT_LATEST_SQL = f"""
WITH v AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_epoch, received_at FROM ratings
  WHERE rating IN ({_VALID_LIST}) AND rated_epoch IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rated_epoch DESC, received_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions
  FROM v)
SELECT user_id, movie_id, rating, to_timestamp(rated_epoch) AS rated_at, n_versions FROM r WHERE rn = 1
"""


def ingest(
    ratings: DataFrame, movies: DataFrame, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write the distinct valid rows to ``clean_path`` and the rejects to ``quarantine_path``."""
    checked = R.checked_rows(ratings, movies).persist(StorageLevel.DISK_ONLY)
    R.clean_rows(checked).write.parquet(clean_path)
    R.quarantine_rows(checked).write.parquet(quarantine_path)
    checked.unpersist()
    return ratings.sparkSession.read.parquet(clean_path)


def ratings_ingest(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Clean ratings table (distinct valid rows), with rejected rows quarantined beside it."""
    root = out_path or fresh_path(spark, "ratings_ingest")
    return ingest(
        read_ratings(spark, folder), read_movies(spark, folder),
        f"{root}/clean", f"{root}/quarantine",
    )


def ratings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rejected feed rows, the first check each fails, and their copies."""
    return R.quarantine_rows(R.checked_rows(read_ratings(spark, folder), read_movies(spark, folder)))


def merge_latest(
    spark: SparkSession, feed: DataFrame, table_root: str, feed_id: str
) -> DataFrame:
    """Upsert ``feed`` into the current-ratings table at ``table_root``.

    The table is keyed by user and movie.  Its part ``current`` has one row per
    key; ``versions`` has every distinct valid row ever fed, with the feed that
    brought it, so that repeats are known.  A merge rewrites the current rows
    of only those buckets for which the feed has something new.  Feeding the
    same rows again changes nothing, and feeds can arrive in any order.
    Returns the current rating per (user, movie).
    """
    table = BucketTable(spark, table_root, ["user_id", "movie_id"])
    fresh = R.valid_versions(feed).distinct()
    if table.files:
        stored = table.read("versions", table.touched(fresh))
        if stored is not None:
            fresh = fresh.join(stored, R.FEED_COLUMNS, "left_anti")
    added = table.write("versions", fresh.withColumn("feed_id", F.lit(feed_id)))
    if added:
        summaries = R.summarize_versions(table.read_files(added))
        earlier = table.read("current", {files.bucket for files in added})
        if earlier is not None:
            summaries = R.merge_summaries(earlier.unionByName(summaries))
        table.commit(replaced=table.write("current", summaries), added=added)
    current = table.read("current")
    return R.latest_ratings(fresh) if current is None else R.current_ratings(current)


def ratings_upsert_latest(
    spark: SparkSession, folder: str, table_root: str | None = None
) -> DataFrame:
    """Merge the ratings feed into a current-ratings table keyed by user and movie."""
    root = table_root or fresh_path(spark, "ratings_current")
    return merge_latest(spark, read_ratings(spark, folder), root, "ratings")
