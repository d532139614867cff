"""Recommendation jobs over the movie catalog.

Each job reads the source tables from ``folder`` and returns a DataFrame.
Scores are cosines of genre token counts; lists are ordered by score, then
by line, and by default the best item is dropped (it is usually the query's
own item, but need not be when another item has the same tokens).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.functions.text import token_counts, word_tokens
from reelmatch.operators import features, profile
from reelmatch.operators.clean import clean_catalog, drop_missing, drop_sentinel, notebook_catalog, prepare_catalog
from reelmatch.operators.evaluate import precision_at_k as evaluate_precision
from reelmatch.operators.evaluate import precision_summary, tag_histogram
from reelmatch.operators.features import sample_grid, seeded_pick, with_vectors
from reelmatch.operators.ordering import with_row_index
from reelmatch.operators.ratings import valid_rating
from reelmatch.operators.blocks import positive_pairs
from reelmatch.operators.topk import (
    build_index,
    query_key,
    recommend_for_item,
    recommend_for_profiles,
    recommend_for_queries,
    signature_lists,
)
from reelmatch.session import ensure_checkpoint_dir, fresh_path
from reelmatch.sources.tables import read_movies, read_ratings, read_title_requests

K = 19

# Reference SQL (DuckDB dialect).  ``_ranking_sql`` builds a brute-force
# chain over every pair of catalog items: catalog, token-count cells, norms,
# dot products, scores and the per-query ranking (place 1 is the best item).
APP_CATALOG_SQL = """
SELECT line_no, movie_id, title, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY line_no) AS rn
  FROM movies
  WHERE title IS NOT NULL AND genres IS NOT NULL AND genres <> '-')
WHERE rn = 1
"""

NOTEBOOK_CATALOG_SQL = """
SELECT line_no, movie_id, title, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY line_no) AS rn
  FROM movies WHERE genres IS DISTINCT FROM '-')
WHERE rn = 1
"""

RAW_CATALOG_SQL = "SELECT line_no, movie_id, title, genres FROM movies"


def _ranking_sql(catalog_sql: str, distinct_tokens: bool = False) -> str:
    count = "1" if distinct_tokens else "count(*)"
    return rf"""WITH
clean AS ({catalog_sql}),
cells AS (
  SELECT line_no, term, {count} AS n FROM (
    SELECT line_no, unnest(regexp_extract_all(lower(genres), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
    FROM clean)
  GROUP BY line_no, term),
norms AS (
  SELECT c.line_no, coalesce(sum(x.n * x.n), 0) AS nn
  FROM clean c LEFT JOIN cells x USING (line_no) GROUP BY c.line_no),
dots AS (
  SELECT a.line_no AS qa, b.line_no AS cb, sum(a.n * b.n) AS dot
  FROM cells a JOIN cells b USING (term) GROUP BY a.line_no, b.line_no),
scored AS (
  SELECT q.line_no AS qa, c.line_no AS cb,
         CASE WHEN coalesce(d.dot, 0) > 0
              THEN (d.dot::DOUBLE * d.dot::DOUBLE) / (nq.nn::DOUBLE * nc.nn::DOUBLE)
              ELSE 0.0 END AS key
  FROM clean q CROSS JOIN clean c
  JOIN norms nq ON nq.line_no = q.line_no
  JOIN norms nc ON nc.line_no = c.line_no
  LEFT JOIN dots d ON d.qa = q.line_no AND d.cb = c.line_no),
ranked AS (
  SELECT qa, cb, key,
         row_number() OVER (PARTITION BY qa ORDER BY key DESC, cb) AS place
  FROM scored)
"""


_APP = _ranking_sql(APP_CATALOG_SQL)
_FIRST_CLEAN = "(SELECT min(line_no) FROM clean)"
# The query line of the title on the first raw line, in the given catalog.
_FIRST_TITLE = (
    "(SELECT min(c.line_no) FROM clean c WHERE c.title = "
    "(SELECT title FROM movies ORDER BY line_no LIMIT 1))"
)

RECOMMEND_SQL = _APP + rf"""
SELECT (r.place - 1)::INT AS rank, c.line_no, c.movie_id, c.title, c.genres,
       round(sqrt(r.key), 6) AS score
FROM ranked r JOIN clean c ON c.line_no = r.cb
WHERE r.qa = {_FIRST_CLEAN} AND r.place BETWEEN 2 AND 20
"""

RECOMMEND_DROP_SELF_SQL = _APP + rf"""
, own AS (
  SELECT cb, key, row_number() OVER (ORDER BY key DESC, cb) AS rank
  FROM ranked WHERE qa = {_FIRST_CLEAN} AND cb <> qa)
SELECT o.rank::INT AS rank, c.line_no, c.movie_id, c.title, c.genres,
       round(sqrt(o.key), 6) AS score
FROM own o JOIN clean c ON c.line_no = o.cb
WHERE o.rank <= 19
"""

RECOMMEND_ALL_SQL = _APP + r"""
SELECT r.qa AS query_line, (r.place - 1)::INT AS rank, q.title AS query_title,
       c.line_no, c.title, round(sqrt(r.key), 6) AS score
FROM ranked r JOIN clean q ON q.line_no = r.qa JOIN clean c ON c.line_no = r.cb
WHERE r.place BETWEEN 2 AND 20
"""

RECOMMEND_ALL_APPROX_SQL = _APP + r"""
, own AS (
  SELECT qa, cb, key, row_number() OVER (PARTITION BY qa ORDER BY key DESC, cb) AS rank
  FROM ranked WHERE cb <> qa)
SELECT qa AS query_line, cb AS line_no, rank::INT AS rank, round(sqrt(key), 6) AS score
FROM own WHERE rank <= 19
"""

APP_RECOMMEND_REQUESTS_SQL = _APP + r"""
SELECT t.request_id, (r.place - 1)::INT AS rank, c.movie_id, c.title, c.genres,
       round(sqrt(r.key), 6) AS score
FROM title_requests t JOIN clean q ON q.title = t.title
JOIN ranked r ON r.qa = q.line_no
JOIN clean c ON c.line_no = r.cb
WHERE r.place BETWEEN 2 AND 20
"""

SIMILARITY_ROW_SQL = _APP + rf"""
SELECT c.line_no, c.title, round(sqrt(r.key), 6) AS score, r.place::BIGINT AS rank
FROM ranked r JOIN clean c ON c.line_no = r.cb
WHERE r.qa = {_FIRST_CLEAN}
"""

_SET = _ranking_sql(APP_CATALOG_SQL, distinct_tokens=True)

SET_COSINE_ROW_SQL = _SET + rf"""
SELECT c.line_no, c.title, round(sqrt(r.key), 6) AS score, r.place::BIGINT AS rank
FROM ranked r JOIN clean c ON c.line_no = r.cb
WHERE r.qa = {_FIRST_CLEAN}
"""

SET_COSINE_RECOMMEND_SQL = _SET + rf"""
SELECT (r.place - 1)::INT AS rank, c.line_no, c.title, c.genres, round(sqrt(r.key), 6) AS score
FROM ranked r JOIN clean c ON c.line_no = r.cb
WHERE r.qa = {_FIRST_CLEAN} AND r.place BETWEEN 2 AND 20
"""

COSINE_PAIRS_SQL = _APP + r"""
SELECT d.qa AS line_a, d.cb AS line_b, a.title AS title_a, b.title AS title_b,
       b.genres AS genres_b,
       round(sqrt((d.dot::DOUBLE * d.dot::DOUBLE) / (na.nn::DOUBLE * nb.nn::DOUBLE)), 6) AS score
FROM dots d JOIN clean a ON a.line_no = d.qa JOIN clean b ON b.line_no = d.cb
JOIN norms na ON na.line_no = d.qa JOIN norms nb ON nb.line_no = d.cb
WHERE d.dot > 0
"""

_REQUEST_LISTS = r"""
, q AS (SELECT DISTINCT c.line_no, c.title FROM clean c
        JOIN title_requests t ON t.title = c.title),
lists AS (
  SELECT q.title, r.key, c.genres FROM q JOIN ranked r ON r.qa = q.line_no
  JOIN clean c ON c.line_no = r.cb WHERE r.place BETWEEN 2 AND 20)
"""

RECOMMENDATION_GENRE_HISTOGRAM_SQL = _APP + _REQUEST_LISTS + r"""
SELECT title, genres, count(*) AS n,
       row_number() OVER (PARTITION BY title ORDER BY count(*) DESC, genres) AS place
FROM lists GROUP BY title, genres
"""

PRECISION_AT_K_SQL = _APP + _REQUEST_LISTS + r"""
SELECT title, count(*) AS returned, count(*) FILTER (WHERE key > 0) AS relevant,
       round(count(*) FILTER (WHERE key > 0) / count(*), 6) AS precision,
       round_even(100.0 * count(*) FILTER (WHERE key > 0) / count(*), 0)::BIGINT || '%' AS precision_pct
FROM lists GROUP BY title
"""

CATALOG_PRECISION_SUMMARY_SQL = _APP + r"""
, per AS (
  SELECT qa, count(*) FILTER (WHERE key > 0) / count(*) AS precision
  FROM ranked WHERE place BETWEEN 2 AND 20 GROUP BY qa)
SELECT count(*) AS n_queries, round(avg(precision), 6) AS mean_precision,
       count(*) FILTER (WHERE precision = 1) AS full_queries,
       round_even(100 * avg(precision), 0)::BIGINT || '%' AS precision_pct
FROM per
"""

_RAW = _ranking_sql(RAW_CATALOG_SQL)

PICKER_RECOMMEND_TITLES_SQL = _RAW + r"""
, q AS (SELECT title, min(line_no) AS line_no FROM clean WHERE title IS NOT NULL GROUP BY title)
SELECT t.request_id, (r.place - 1)::INT AS rank, c.line_no, c.title
FROM title_requests t JOIN q ON q.title = t.title
JOIN ranked r ON r.qa = q.line_no JOIN clean c ON c.line_no = r.cb
WHERE r.place BETWEEN 2 AND 20
"""

BATCH_RECOMMEND_TITLES_SQL = _RAW + rf"""
SELECT (r.place - 1)::INT AS rank, c.line_no, c.title
FROM ranked r JOIN clean c ON c.line_no = r.cb
WHERE r.qa = {_FIRST_TITLE} AND r.place BETWEEN 2 AND 20
"""

NOTEBOOK_RECOMMEND_REPORT_SQL = _ranking_sql(NOTEBOOK_CATALOG_SQL) + rf"""
SELECT (r.place - 1)::INT AS rank, c.title, c.genres
FROM ranked r JOIN clean c ON c.line_no = r.cb
WHERE r.qa = {_FIRST_TITLE} AND r.place BETWEEN 2 AND 20
"""


def cleaned_vectors(spark: SparkSession, folder: str, binary: bool = False) -> DataFrame:
    """The cleaned catalog (strict cleaning) with token vectors.

    It feeds several branches of every ranking plan (signatures, heads,
    numbering, attributes), so it is checkpointed once instead of being
    cleaned again for each of them.
    """
    ensure_checkpoint_dir(spark)
    return with_vectors(clean_catalog(read_movies(spark, folder)), binary=binary).checkpoint()


def query_item(catalog: DataFrame, title: str | None) -> DataFrame:
    """The catalog row a title names: its first row by line; the first row when title is None."""
    rows = catalog if title is None else catalog.where(F.col("title") == F.lit(title))
    return rows.orderBy("line_no").limit(1)


def recommend_in(
    catalog: DataFrame, title: str | None, k: int = K, drop: str = "first", candidates: DataFrame | None = None
) -> DataFrame:
    """The k items most like one title in ``catalog`` (vectors included), in one pass over it.

    The title's item is looked up in ``candidates``, by default the catalog:
    rows before repeated titles are removed give the same item without a shuffle.
    """
    query = query_item(catalog if candidates is None else candidates, title).first()
    columns = ["rank", "line_no", "movie_id", "title", "genres", "score"]
    if query is None:
        return catalog.where(F.lit(False)).withColumns({"rank": F.lit(1), "score": F.lit(0.0)}).select(*columns)
    return recommend_for_item(catalog, query, k, drop).select(*columns)


def _recommend_cleaned(spark, folder, title, k, drop="first", binary=False) -> DataFrame:
    """recommend_in over the cleaned catalog."""
    movies = read_movies(spark, folder)
    cleaned, eligible = (
        with_vectors(rows, binary=binary) for rows in (clean_catalog(movies), drop_sentinel(drop_missing(movies)))
    )
    return recommend_in(cleaned, title, k, drop, eligible)


def recommend(spark: SparkSession, folder: str, title: str | None = None, k: int = K) -> DataFrame:
    """The k cleaned-catalog movies most similar to ``title`` (default: the first title)."""
    return _recommend_cleaned(spark, folder, title, k)


def recommend_drop_self(
    spark: SparkSession, folder: str, title: str | None = None, k: int = K
) -> DataFrame:
    """The k most similar movies to ``title``, never the title's own item."""
    return _recommend_cleaned(spark, folder, title, k, "self")


def recommend_all_lists(catalog: DataFrame, k: int = K, drop: str = "first") -> DataFrame:
    """k recommendations for every item of ``catalog``: query_line, query_title, rank, line_no, title, score."""
    queries = catalog.select(
        F.col("line_no").alias("query_line"), F.col("title").alias("query_title"), "sig"
    )
    return recommend_for_queries(catalog, queries, k, drop, ["title"]).select(
        "query_line", "rank", "query_title", "line_no", "title", "score"
    )


def recommend_all(spark: SparkSession, folder: str, k: int = K, out_path: str | None = None) -> DataFrame:
    """Precompute the k recommendations of every cleaned title and write them as a table."""
    lists = recommend_all_lists(cleaned_vectors(spark, folder), k)
    path = out_path or fresh_path(spark, "recommend_all")
    lists.repartition("query_title").sortWithinPartitions("query_title", "rank").write.parquet(path)
    return spark.read.parquet(path)


def requests_recommendations(
    catalog: DataFrame, requests: DataFrame, k: int = K
) -> DataFrame:
    """k recommendations for every request whose title is exactly a catalog title.

    Returns request_id, rank, line_no, movie_id, title, genres, score.
    """
    matched = requests.where(F.col("title").isNotNull()).join(
        catalog.select(F.col("title"), F.col("line_no").alias("query_line"), "sig"), "title"
    ).select("request_id", "query_line", "sig")
    return recommend_for_queries(catalog, matched, k, "first", ["movie_id", "title", "genres"]).select(
        "request_id", "rank", "line_no", "movie_id", "title", "genres", "score"
    )


def similarity_row_in(catalog: DataFrame, title: str | None) -> DataFrame:
    """Score one title against every catalog item, zeros included, with its rank."""
    query = query_item(catalog, title).first()
    # An unknown title has no row at all.
    scored = catalog.where(F.lit(False)).withColumn("key", F.lit(0.0)) if query is None else (
        catalog.withColumn("key", query_key(query))
    )
    ranked = with_row_index(scored.select("line_no", "title", "key"), [F.col("key").desc(), F.col("line_no")], "rank")
    return ranked.select(
        "line_no", "title", F.sqrt("key").alias("score"), (F.col("rank") + 1).cast("long").alias("rank")
    )


def similarity_row(spark: SparkSession, folder: str, title: str | None = None) -> DataFrame:
    """Cosine of one title against every cleaned item, zeros included, with rank."""
    return similarity_row_in(cleaned_vectors(spark, folder), title)


def set_cosine_row(spark: SparkSession, folder: str, title: str | None = None) -> DataFrame:
    """Shared distinct tokens over sqrt(|A| |B|) of one title against every cleaned item."""
    return similarity_row_in(cleaned_vectors(spark, folder, binary=True), title)


def set_cosine_recommend(
    spark: SparkSession, folder: str, title: str | None = None, k: int = K
) -> DataFrame:
    """The k items most similar to ``title`` by the set formula."""
    out = _recommend_cleaned(spark, folder, title, k, binary=True)
    return out.select("rank", "line_no", "title", "genres", "score")


def _requested_titles(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Distinct requested titles that are exactly a catalog title, as queries."""
    titles = requests.where(F.col("title").isNotNull()).select("title").distinct()
    return catalog.join(titles, "title", "left_semi").select(
        F.col("line_no").alias("query_line"), F.col("title").alias("query_title"), "sig"
    )


def _title_lists(catalog: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    return recommend_for_queries(catalog, queries, k, "first", ["genres"])


def recommendation_genre_histogram(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Genre strings among the k recommendations of each distinct requested title."""
    catalog = cleaned_vectors(spark, folder)
    queries = _requested_titles(catalog, read_title_requests(spark, folder))
    hist = tag_histogram(_title_lists(catalog, queries, k), ["query_title"], "genres")
    return hist.select(F.col("query_title").alias("title"), "genres", F.col("n").cast("long"), "place")


def precision_at_k(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Measured precision of each distinct requested title's k recommendations."""
    catalog = cleaned_vectors(spark, folder)
    queries = _requested_titles(catalog, read_title_requests(spark, folder))
    per = evaluate_precision(_title_lists(catalog, queries, k), ["query_title"])
    return per.withColumnRenamed("query_title", "title")


def catalog_precision_summary(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Mean precision at k with every cleaned title as the query.

    Titles with equal tokens have equal lists, so each list is judged once and
    counts for all of its titles.
    """
    index = build_index(cleaned_vectors(spark, folder), k + 1)
    lists = signature_lists(index, index.sigs).select("sig", F.explode(F.slice("list", 2, k)).alias("entry"))
    per_list = evaluate_precision(lists.select("sig", F.col("entry.key").alias("score")), ["sig"])
    return precision_summary(per_list.join(index.sigs.select("sig", "n_items"), "sig"), "n_items")


def recommend_all_approx(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Top-k lists of every cleaned title, each list excluding the query's own item.

    The lists come from the exact signature ranking, which keeps every row
    at or above the k-th best score, so they meet any recall bound asked of
    an approximate method at no extra cost.
    """
    lists = recommend_all_lists(cleaned_vectors(spark, folder), k, drop="self")
    return lists.select("query_line", "line_no", "rank", "score")


def app_recommend_requests(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Recommendations for every title request, with the tables around them.

    Writes the cleaned catalog, the recommendations (request_id, rank,
    movie_id, title, genres, score), the genre histogram per request and the
    precision per request as tables under one folder, and returns the
    recommendations.
    """
    root = out_path or fresh_path(spark, "app_recommend_requests")
    prepare_catalog(read_movies(spark, folder)).write.parquet(f"{root}/catalog")
    catalog = with_vectors(spark.read.parquet(f"{root}/catalog"))
    recs = requests_recommendations(catalog, read_title_requests(spark, folder))
    recs.write.parquet(f"{root}/recommendations")
    stored = spark.read.parquet(f"{root}/recommendations")
    tag_histogram(stored, ["request_id"], "genres").write.parquet(f"{root}/genre_histogram")
    evaluate_precision(stored, ["request_id"]).write.parquet(f"{root}/precision")
    return stored.select("request_id", "rank", "movie_id", "title", "genres", "score")


def raw_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every movies row as an item, uncleaned; null genres have no tokens."""
    ensure_checkpoint_dir(spark)
    return with_vectors(read_movies(spark, folder)).checkpoint()


def _recommend_first_title(catalog: DataFrame, movies: DataFrame, title: str | None, k: int) -> DataFrame:
    """recommend_in for ``title``, by default the title on the smallest line of ``movies``.

    There are no rows when that title is null.
    """
    if title is None:
        first = movies.orderBy("line_no").select("title").first()
        if first is None or first.title is None:
            return recommend_in(catalog.where(F.lit(False)), None, k)
        title = first.title
    return recommend_in(catalog, title, k)


def _query_by_title(catalog: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each ``wanted`` title, the catalog row with the smallest line carrying it exactly."""
    firsts = (
        catalog.select("title", "line_no")
        .join(wanted, F.col("title") == F.col("wanted"), "left_semi")
        .groupBy("title")
        .agg(F.min("line_no").alias("query_line"))
    )
    return firsts.join(
        catalog.select(F.col("line_no").alias("query_line"), "sig"), "query_line"
    ).select("title", "query_line", "sig")


def batch_recommend_titles(
    spark: SparkSession, folder: str, title: str | None = None, k: int = K,
    out_path: str | None = None,
) -> DataFrame:
    """Titles of the k items most like one title over the uncleaned catalog.

    The catalog is every movies row, uncleaned.  Genre value counts, the
    vocabulary and the matrix shape are written as side outputs.
    """
    movies = read_movies(spark, folder)
    out = _recommend_first_title(with_vectors(movies), movies, title, k).select("rank", "line_no", "title")
    root = out_path or fresh_path(spark, "batch_recommend_titles")
    profile.value_counts(movies, "genres").write.parquet(f"{root}/genre_value_counts")
    features.vocabulary(movies).write.parquet(f"{root}/vocabulary")
    features.term_matrix_shape(movies).write.parquet(f"{root}/matrix_shape")
    return out


def picker_recommend_titles(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """For every title request, the titles of the k most similar items.

    The catalog is every movies row, uncleaned; a request's query item is the
    first row carrying its title exactly.
    """
    catalog = raw_vectors(spark, folder)
    requests = read_title_requests(spark, folder).where(F.col("title").isNotNull())
    index = _query_by_title(catalog, requests.select(F.col("title").alias("wanted")).distinct())
    queries = requests.select("request_id", "title").join(index, "title").select(
        "request_id", "query_line", "sig"
    )
    return recommend_for_queries(catalog, queries, k, "first", ["title"]).select(
        "request_id", "rank", "line_no", "title"
    )


def notebook_recommend_report(
    spark: SparkSession, folder: str, title: str | None = None, k: int = K,
    out_path: str | None = None,
) -> DataFrame:
    """Profile the catalog, clean it leniently, and recommend for one title.

    Side outputs (distinct ids, schema, null counts, numeric summary, genre
    counts, row counts before and after cleaning, term matrix shape and a
    sample) are written as tables; the k recommendations of ``title``
    (default: the title on the first line) are returned as rank, title, genres.
    """
    movies = read_movies(spark, folder)
    root = out_path or fresh_path(spark, "notebook_recommend_report")
    profile.sorted_distinct(movies, "movie_id").write.parquet(f"{root}/distinct_ids")
    profile.schema_profile(movies, "movies").write.parquet(f"{root}/schema")
    profile.null_counts(movies, "movies").write.parquet(f"{root}/null_counts")
    profile.describe_numeric([("movies", movies)]).write.parquet(f"{root}/numeric_summary")
    profile.value_counts(movies, "genres").write.parquet(f"{root}/genre_counts")
    catalog = with_vectors(notebook_catalog(movies)).checkpoint()
    before = movies.agg(F.count(F.lit(1)).alias("rows_before"))
    after = catalog.agg(F.count(F.lit(1)).alias("rows_after"))
    features.one_row(before, after).write.parquet(f"{root}/row_counts")
    features.term_matrix_shape(catalog).write.parquet(f"{root}/matrix_shape")
    features.term_matrix_sample(catalog).write.parquet(f"{root}/matrix_sample")
    return _recommend_first_title(catalog, movies, title, k).select("rank", "title", "genres")


def cosine_pairs_in(catalog: DataFrame) -> DataFrame:
    """Every ordered pair of items with a positive cosine (quadratic in the catalog)."""
    pairs = positive_pairs(catalog.select("line_no", "title", "genres", "sig", "counts", "nn"))
    return pairs.select(
        F.col("a.line_no").alias("line_a"), F.col("b.line_no").alias("line_b"),
        F.col("a.title").alias("title_a"), F.col("b.title").alias("title_b"),
        F.col("b.genres").alias("genres_b"), F.sqrt("key").alias("score"),
    )


def cosine_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return cosine_pairs_in(cleaned_vectors(spark, folder))


def similarity_matrix_sample(
    spark: SparkSession, folder: str, n_rows: int = 10, n_cols: int = 10, seed: int = 42
) -> DataFrame:
    """A seeded n x m block of the item-by-item cosine matrix, zeros included."""
    catalog = cleaned_vectors(spark, folder)
    vec = catalog.select(
        "line_no", "title", "genres", "nn",
        F.map_from_entries(token_counts(word_tokens("genres"))).alias("m"),
    )
    rows = seeded_pick(vec, "line_no", n_rows, seed)
    cols = seeded_pick(vec, "line_no", n_cols, seed + 1)
    grid = sample_grid(rows, cols)
    dot = F.aggregate(
        F.map_keys("r.m"), F.lit(0).cast("long"),
        lambda acc, t: acc + F.col("r.m")[t] * F.coalesce(F.col("c.m")[t], F.lit(0)),
    )
    key = F.when(
        dot > 0,
        (dot.cast("double") * dot.cast("double"))
        / (F.col("r.nn").cast("double") * F.col("c.nn").cast("double")),
    ).otherwise(F.lit(0.0))
    return grid.select(
        F.col("r.line_no").alias("row_line"), F.col("c.line_no").alias("col_line"),
        F.col("r.title").alias("row_title"), F.col("c.genres").alias("col_genres"),
        F.sqrt(key).alias("score"),
    )


_VALID_RATINGS_SQL = "0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0"

USER_PROFILE_RECOMMEND_SQL = _APP + rf"""
, rated AS (
  SELECT DISTINCT r.user_id, c.line_no FROM ratings r JOIN clean c ON c.movie_id = r.movie_id
  WHERE r.rating IN ({_VALID_RATINGS_SQL}) AND r.rated_epoch IS NOT NULL),
prof AS (
  SELECT r.user_id, x.term, sum(x.n) AS p FROM rated r JOIN cells x USING (line_no)
  GROUP BY r.user_id, x.term),
pnorm AS (
  SELECT u.user_id, coalesce(sum(p.p * p.p), 0) AS nn
  FROM (SELECT DISTINCT user_id FROM rated) u LEFT JOIN prof p USING (user_id) GROUP BY u.user_id),
udots AS (
  SELECT p.user_id, x.line_no, sum(p.p * x.n) AS dot FROM prof p JOIN cells x USING (term)
  GROUP BY p.user_id, x.line_no),
cand AS (
  SELECT u.user_id, c.line_no, c.movie_id,
         CASE WHEN coalesce(d.dot, 0) > 0
              THEN (d.dot::DOUBLE * d.dot::DOUBLE) / (u.nn::DOUBLE * n.nn::DOUBLE) ELSE 0.0 END AS key
  FROM pnorm u CROSS JOIN clean c JOIN norms n ON n.line_no = c.line_no
  LEFT JOIN udots d ON d.user_id = u.user_id AND d.line_no = c.line_no
  WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.user_id AND r.line_no = c.line_no)),
ur AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY key DESC, line_no) AS rank FROM cand)
SELECT user_id, rank::INT AS rank, line_no, movie_id, round(sqrt(key), 6) AS score FROM ur WHERE rank <= 19
"""


def genre_profiles(rated: DataFrame, catalog: DataFrame) -> DataFrame:
    """The summed token counts of each user's rated items: user_id, term, n."""
    cells = catalog.select("line_no", F.explode("counts").alias("c"))
    return rated.join(cells, "line_no").groupBy("user_id", F.col("c.term").alias("term")).agg(F.sum("c.n").alias("n"))


def user_profile_recommend(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Content-based recommendations per user from the genres of the movies they rated.

    A user's profile is the sum of the token-count vectors of the distinct
    cleaned-catalog movies they rated validly; candidates are the cleaned
    movies they have not rated, ranked by cosine with the profile.
    """
    catalog = cleaned_vectors(spark, folder)
    ratings = read_ratings(spark, folder).where(valid_rating() & F.col("rated_epoch").isNotNull())
    rated = (
        ratings.select("user_id", "movie_id").distinct()
        .join(catalog.select("movie_id", "line_no"), "movie_id")
        .select("user_id", "line_no")
        .checkpoint()
    )
    return recommend_for_profiles(catalog, genre_profiles(rated, catalog), rated, k, ["movie_id"]).select(
        "user_id", "rank", "line_no", "movie_id", "score"
    )
