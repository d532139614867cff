"""What users think of the movies: ratings by movie, and starter lists by genre for new users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmatch.operators import ratings as R
from reelmatch.operators.clean import clean_catalog
from reelmatch.sources.tables import read_movies, read_ratings

LIKED = 4.0
LIST_LENGTH = 19
NO_GENRE = "(no genres listed)"

_VALID_LIST = ", ".join(str(v) for v in R.VALID_RATINGS)
_KEPT_SQL = """
kept AS (
  SELECT * FROM movies WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> '-'
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY line_no) = 1)"""

# Reference SQL (DuckDB dialect).
MOVIE_RATING_SUMMARY_SQL = f"""
WITH {_KEPT_SQL},
owners AS (
  SELECT m.movie_id, min(k.line_no) AS line_no FROM movies m JOIN kept k ON m.title = k.title GROUP BY m.movie_id),
votes AS (
  SELECT o.line_no, r.user_id, r.rating FROM ratings r JOIN owners o ON r.movie_id = o.movie_id
  WHERE r.rating IN ({_VALID_LIST}) AND r.rated_epoch IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY o.line_no, r.user_id
                             ORDER BY r.rated_epoch DESC, r.received_at DESC, r.rating DESC) = 1)
SELECT k.line_no, k.movie_id, k.title,
       (SELECT count(*) FROM owners o WHERE o.line_no = k.line_no) AS n_ids,
       count(v.rating) AS n_users, avg(v.rating) AS mean_rating
FROM kept k LEFT JOIN votes v ON v.line_no = k.line_no
GROUP BY k.line_no, k.movie_id, k.title
"""

NEW_USER_STARTER_LISTS_SQL = f"""
WITH {_KEPT_SQL},
genre_movies AS (
  SELECT DISTINCT lower(trim(part)) AS genre, line_no, movie_id, title
  FROM (SELECT *, unnest(string_split(genres, '|')) AS part FROM kept)
  WHERE lower(trim(part)) NOT IN ('', '{NO_GENRE}')),
votes AS (
  SELECT movie_id, rating FROM ratings WHERE rating IN ({_VALID_LIST}) AND rated_epoch IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                             ORDER BY rated_epoch DESC, received_at DESC, rating DESC) = 1),
liked AS (
  SELECT g.genre, g.line_no, g.movie_id, g.title, count(*) FILTER (v.rating >= {LIKED}) AS likes,
         count(v.rating) AS n_users, avg(v.rating) AS mean_rating
  FROM genre_movies g LEFT JOIN votes v ON v.movie_id = g.movie_id
  GROUP BY g.genre, g.line_no, g.movie_id, g.title)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY likes DESC, line_no) AS INT) AS rank,
       line_no, movie_id, title, likes, n_users, mean_rating
FROM liked QUALIFY rank <= {LIST_LENGTH}
"""


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Raters and mean stars of every cleaned-catalog movie, over all ids its title was listed under.

    An id listed with several titles belongs to the movie that comes first in
    the catalog.  A user counts once per movie, with the latest rating.
    """
    movies = read_movies(spark, folder)
    kept = clean_catalog(movies).select("line_no", "movie_id", "title")
    owners = (
        movies.select("movie_id", "title")
        .join(kept.select("title", "line_no"), "title")
        .groupBy("movie_id")
        .agg(F.min("line_no").alias("line_no"))
    )
    ids = owners.groupBy("line_no").agg(F.count(F.lit(1)).alias("n_ids"))
    latest = F.max(F.struct("rated_epoch", "received_at", "rating")).alias("latest")
    votes = (
        R.valid_versions(read_ratings(spark, folder))
        .join(owners, "movie_id")
        .drop("movie_id")
        # Dealt out first: the latest row is found by sorting, and tasks of the join can be large.
        .repartition("line_no", "user_id")
        .groupBy("line_no", "user_id")
        .agg(latest)
        .groupBy("line_no")
        .agg(F.count(F.lit(1)).alias("n_users"), F.avg("latest.rating").alias("mean_rating"))
    )
    return (
        kept.join(ids, "line_no", "left")
        .join(votes, "line_no", "left")
        .fillna(0, ["n_ids", "n_users"])
        .select("line_no", "movie_id", "title", "n_ids", "n_users", "mean_rating")
    )


def new_user_starter_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The most liked movies of each genre, for users who have no ratings to build a profile from."""
    votes = (
        R.latest_ratings(R.valid_versions(read_ratings(spark, folder)))
        .groupBy("movie_id")
        .agg(
            F.count_if(F.col("rating") >= LIKED).alias("likes"),
            F.count(F.lit(1)).alias("n_users"),
            F.avg("rating").alias("mean_rating"),
        )
    )
    genres = F.array_distinct(F.transform(F.split("genres", r"\|"), lambda part: F.lower(F.trim(part))))
    listed = (
        clean_catalog(read_movies(spark, folder))
        .join(votes, "movie_id", "left")
        .fillna(0, ["likes", "n_users"])
        .withColumn("genre", F.explode(genres))
        .where(~F.col("genre").isin("", NO_GENRE))
    )
    best_first = Window.partitionBy("genre").orderBy(F.desc("likes"), "line_no")
    return (
        listed.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= LIST_LENGTH)
        .select("genre", "rank", "line_no", "movie_id", "title", "likes", "n_users", "mean_rating")
    )
