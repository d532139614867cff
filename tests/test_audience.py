"""Hand-worked cases of ratings by movie and of starter lists."""

from __future__ import annotations

from reelmatch.plans.audience import movie_rating_summary, new_user_starter_lists


def test_ratings_under_ids_of_dropped_rows_count(spark, tmp_path):
    movies = [(1, 10, "A", "Drama| comedy |DRAMA"), (2, 11, "A", "-"), (3, 12, "B", "Comedy"), (4, 11, "B", None)]
    # The same user rates A under both ids; the later rating counts.
    ratings = [(1, 10, 5.0, 100), (1, 11, 2.0, 200), (2, 11, 4.0, 100), (2, 11, 4.0, 100), (3, 12, 9.0, 100)]
    spark.createDataFrame(movies, "line_no long, movie_id long, title string, genres string").write.parquet(
        f"{tmp_path}/movies.parquet"
    )
    spark.createDataFrame(ratings, "user_id long, movie_id long, rating double, rated_epoch long").selectExpr(
        "*", "timestamp_seconds(rated_epoch) AS received_at"
    ).write.parquet(f"{tmp_path}/ratings.parquet")
    summary = movie_rating_summary(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [tuple(row) for row in summary] == [(1, 10, "A", 2, 2, 3.0), (3, 12, "B", 1, 0, None)]
    lists = new_user_starter_lists(spark, str(tmp_path)).orderBy("genre", "rank").collect()
    assert [tuple(row) for row in lists] == [
        ("comedy", 1, 1, 10, "A", 1, 1, 5.0),
        ("comedy", 2, 3, 12, "B", 0, 0, None),
        ("drama", 1, 1, 10, "A", 1, 1, 5.0),
    ]
