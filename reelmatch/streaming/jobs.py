"""Streaming jobs: serve title requests, ingest ratings, keep the cleaned catalog current.

All three read parquet files as a stream and keep their progress in a
checkpoint folder, so a stopped job resumes where it left off:

* requests are joined to a precomputed table of recommendation lists
  (stream-static join) and appended to a file sink, whose commit log makes
  every micro-batch land exactly once;
* ratings are validated per micro-batch and appended, minus the rows the
  table already holds, so a batch re-run after a failure adds nothing twice;
* catalog rows are merged per micro-batch into a table keyed by title, of
  which only the buckets with changed titles are written; a batch re-run after
  a failure finds its titles in place.

Recommendation lists are written to a new folder per attempt and used only
when that write has finished.

Nothing already stored is rewritten or removed.

No watermark is used: lateness of a request or a rating changes nothing
and nothing is dropped for it.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.operators import ratings as R
from reelmatch.operators.clean import clean_catalog, keep_first
from reelmatch.operators.features import with_vectors
from reelmatch.operators.topk import recommend_for_queries
from reelmatch.plans.recommend import K
from reelmatch.session import fresh_path
from reelmatch.sources.bucket_table import BucketTable
from reelmatch.sources.tables import finished_write, folder_names, read_movies, stream_table, table_path


CLEAN_RATINGS_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at TIMESTAMP, received_at TIMESTAMP"
)


RECOMMENDATIONS_SCHEMA = (
    "request_id BIGINT, rank INT, movie_id BIGINT, title STRING, genres STRING, score DOUBLE"
)


CATALOG_SCHEMA = "line_no BIGINT, movie_id BIGINT, title STRING, genres STRING"


def _run(writer, checkpoint: str):
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The appended table at ``path``, or None while nothing has been written there."""
    written = any(not name.startswith(("_", ".")) for name in folder_names(spark, path))
    return spark.read.parquet(path) if written else None


def serving_lists(catalog: DataFrame, k: int = K) -> DataFrame:
    """Recommendation lists keyed by query title, ready for a stream-static join."""
    queries = catalog.select(F.col("line_no").alias("query_line"), F.col("title").alias("query_title"), "sig")
    lists = recommend_for_queries(catalog, queries, k, attributes=["movie_id", "title", "genres"])
    return lists.select("query_title", "rank", "movie_id", "title", "genres", "score")


def serve_requests(
    spark: SparkSession,
    requests: DataFrame,
    lists_path: str,
    out_path: str,
    checkpoint: str,
) -> DataFrame:
    """Append the recommendations of every streamed request to ``out_path``."""
    lists = spark.read.parquet(lists_path)
    matched = requests.where(F.col("title").isNotNull()).join(
        lists, requests["title"] == lists["query_title"]
    )
    out = matched.select(
        "request_id", "rank", "movie_id", lists["title"].alias("title"), "genres", "score"
    )
    _run(out.writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint)
    return spark.read.schema(RECOMMENDATIONS_SCHEMA).parquet(out_path)


def request_stream_recommend(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    out_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Serve recommendations for title requests read as a stream.

    ``source`` is a folder of request parquet files (default: the
    title_requests table of ``folder``).  Re-running with the same
    ``out_root`` resumes from the checkpoint without loss or repeats.
    """
    root = out_root or fresh_path(spark, "request_stream_recommend")
    lists_path = finished_write(spark, f"{root}/lists")
    if lists_path is None:
        lists_path = f"{root}/lists/{uuid.uuid4().hex}"
        catalog = with_vectors(clean_catalog(read_movies(spark, folder)))
        serving_lists(catalog).write.parquet(lists_path)
    requests = stream_table(
        spark, source or table_path(folder, "title_requests"), "title_requests", max_files_per_trigger
    )
    return serve_requests(spark, requests, lists_path, f"{root}/recommendations", f"{root}/_checkpoint")


def ratings_batch_writer(movies: DataFrame, clean_path: str, quarantine_path: str):
    """A ``foreachBatch`` function that validates one batch and appends what is new."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tasks = R.feed_tasks(batch)
        checked = R.checked_rows(batch, movies, tasks).persist(StorageLevel.DISK_ONLY)
        fresh = R.clean_rows(checked).withColumn("received_month", F.trunc("received_at", "month"))
        stored = _read_or_none(spark, clean_path)
        if stored is not None:
            span = fresh.agg(F.min("received_month").alias("first"), F.max("received_month").alias("last")).first()
            if span["first"] is not None:
                # Exact repeats share received_at, so only the months of the
                # batch, which are folders of the table, can repeat its rows.
                earlier = stored.where(F.col("received_month").between(span["first"], span["last"]))
                fresh = fresh.join(earlier, fresh.columns, "left_anti")
        # Each task gets as many rows, of a month or a few, however many a month has.
        placed = fresh.repartitionByRange(tasks, "received_at", "user_id")
        placed.write.mode("append").partitionBy("received_month").parquet(clean_path)
        rejected = R.quarantine_rows(checked).withColumn("batch_id", F.lit(batch_id))
        seen = _read_or_none(spark, quarantine_path)
        if seen is not None:
            # A re-run of this batch finds its own rows already stored;
            # rejected rows may hold nulls, so they are matched null-safely.
            cols = rejected.columns
            prev = seen.where(F.col("batch_id") == batch_id).select(
                *[F.col(c).alias(f"_rm_{c}") for c in cols]
            )
            same = [rejected[c].eqNullSafe(prev[f"_rm_{c}"]) for c in cols]
            rejected = rejected.join(prev, same, "left_anti")
        rejected.write.mode("append").partitionBy("batch_id").parquet(quarantine_path)
        checked.unpersist()

    return write_batch


def ratings_stream_ingest(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    out_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate and deduplicate the ratings feed read as a stream into a clean ratings table."""
    root = out_root or fresh_path(spark, "ratings_stream_ingest")
    clean_path, quarantine_path = f"{root}/clean", f"{root}/quarantine"
    movies = read_movies(spark, folder)
    feed = stream_table(spark, source or table_path(folder, "ratings"), "ratings", max_files_per_trigger)
    writer = feed.writeStream.foreachBatch(ratings_batch_writer(movies, clean_path, quarantine_path))
    _run(writer, f"{root}/_checkpoint")
    stored = _read_or_none(spark, clean_path)
    if stored is None:
        return spark.createDataFrame([], CLEAN_RATINGS_SCHEMA)
    return stored.drop("received_month")


def merge_catalog(spark: SparkSession, rows: DataFrame, table_root: str) -> None:
    """Merge catalog rows into the cleaned catalog, a table keyed by title; the first line per title stays."""
    table = BucketTable(spark, table_root, ["title"])
    changed = clean_catalog(rows).select("line_no", "movie_id", "title", "genres")
    if table.files:
        stored = table.read("catalog", table.touched(changed))
        if stored is not None:
            known = stored.select(F.col("title").alias("known_title"), F.col("line_no").alias("known_line"))
            changed = changed.join(
                known, (F.col("title") == F.col("known_title")) & (F.col("line_no") >= F.col("known_line")), "left_anti"
            )
        earlier = table.read("catalog", table.touched(changed))
        if earlier is not None:
            # Only titles of buckets that change are written again.
            changed = keep_first(earlier.unionByName(changed), "title")
    written = table.write("catalog", changed)
    if written:
        table.commit(replaced=written)


def catalog_stream_prepare(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    out_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the cleaned catalog current while catalog rows arrive as a stream."""
    root = out_root or fresh_path(spark, "catalog_stream_prepare")
    table = f"{root}/catalog"
    rows = stream_table(spark, source or table_path(folder, "movies"), "movies", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_catalog(batch.sparkSession, batch, table)

    _run(rows.writeStream.foreachBatch(write_batch), f"{root}/_checkpoint")
    current = BucketTable(spark, table, ["title"]).read("catalog")
    return spark.createDataFrame([], CATALOG_SCHEMA) if current is None else current
