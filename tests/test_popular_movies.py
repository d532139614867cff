"""Movies that hold a large share of the ratings do not burden single tasks.  The ratings are made up."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from reelmatch.plans.audience import movie_rating_summary
from reelmatch.streaming.jobs import ratings_stream_ingest

RATINGS = "user_id long, movie_id long, rating double, rated_epoch long, received_at timestamp"
NOW = datetime(2025, 6, 1, tzinfo=UTC)


@pytest.fixture
def small_partitions(spark):
    """Partitions count as large from a few kB on, and no table is small enough for a broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def ratings(spark):
    """Nine of ten ratings are of movie 1."""
    rows = [(user, 1 if user % 10 else user, 4.0, user, NOW) for user in range(1, 8_001)]
    return spark.createDataFrame(rows, RATINGS).repartition(8)


def test_latest_ratings_are_sorted_where_they_are_dealt_to(spark, tmp_path, ratings):
    ratings.write.parquet(f"{tmp_path}/ratings.parquet")
    movies = [(1, 1, "One", "Drama"), (2, 10, "Ten", "War")]
    spark.createDataFrame(movies, "line_no long, movie_id long, title string, genres string").write.parquet(f"{tmp_path}/movies.parquet")
    summary = movie_rating_summary(spark, str(tmp_path))
    assert sorted((r.movie_id, r.n_users, r.mean_rating) for r in summary.collect()) == [(1, 7_200, 4.0), (10, 1, 4.0)]
    lines = summary._jdf.queryExecution().sparkPlan().toString().splitlines()
    sorting = [i for i, line in enumerate(lines) if "partial_max(struct(rated_epoch" in line]
    assert sorting and all("Exchange" in lines[i + 1] or "Exchange" in lines[i + 2] for i in sorting)
