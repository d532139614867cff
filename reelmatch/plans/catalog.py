"""Catalog jobs: cleaning, its audit trail, features and profiles of the movies table.

Each job takes the folder that holds the source tables and returns a
DataFrame.  Jobs whose result feeds later steps (``prepare_catalog``)
also write it as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmatch.operators import clean, features, profile
from reelmatch.operators.ordering import range_chunks
from reelmatch.operators.spelling import near_names, normal_form
from reelmatch.session import fresh_path
from reelmatch.sources.tables import read_movies, read_title_requests

# Reference SQL (DuckDB dialect) for the catalog jobs, over the source tables.
ELIGIBLE_SQL = "title IS NOT NULL AND genres IS NOT NULL AND genres <> '-'"

CLEAN_SQL = f"""
SELECT line_no, movie_id, title, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY line_no) AS rn
  FROM movies WHERE {ELIGIBLE_SQL})
WHERE rn = 1
"""

PREPARE_CATALOG_SQL = f"""
SELECT (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS pos, line_no, movie_id, title, genres
FROM ({CLEAN_SQL})
"""

PREPARE_CATALOG_NOTEBOOK_SQL = """
SELECT (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS pos, line_no, title, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY line_no) AS rn
  FROM movies WHERE genres IS DISTINCT FROM '-')
WHERE rn = 1
"""

CLEANING_ROW_COUNTS_SQL = f"""
WITH s1 AS (SELECT * FROM movies),
s2 AS (SELECT * FROM s1 WHERE title IS NOT NULL AND genres IS NOT NULL),
s3 AS (SELECT * FROM s2 WHERE genres <> '-'),
s4 AS ({CLEAN_SQL})
SELECT 'raw' AS stage, 1 AS step, count(*) AS n_rows,
       count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS n_titles,
       count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS n_genres FROM s1
UNION ALL SELECT 'no_missing', 2, count(*), count(DISTINCT title), count(DISTINCT genres) FROM s2
UNION ALL SELECT 'no_sentinel', 3, count(*), count(DISTINCT title), count(DISTINCT genres) FROM s3
UNION ALL SELECT 'dedup', 4, count(*), count(DISTINCT title), count(DISTINCT genres) FROM s4
"""

CLEANING_REJECTS_SQL = f"""
WITH kept AS (SELECT title, min(line_no) AS kept_line FROM movies WHERE {ELIGIBLE_SQL} GROUP BY title)
SELECT line_no, movie_id, title, genres, 'missing' AS reason, NULL::BIGINT AS kept_line
FROM movies WHERE title IS NULL OR genres IS NULL
UNION ALL
SELECT line_no, movie_id, title, genres, 'sentinel', NULL
FROM movies WHERE title IS NOT NULL AND genres = '-'
UNION ALL
SELECT m.line_no, m.movie_id, m.title, m.genres, 'duplicate_title', k.kept_line
FROM movies m JOIN kept k ON k.title = m.title
WHERE m.genres IS NOT NULL AND m.genres <> '-' AND m.line_no <> k.kept_line
"""

DEDUP_TITLES_KEEP_FIRST_SQL = """
SELECT line_no, movie_id, title, genres, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY line_no) AS rn,
         count(*) OVER (PARTITION BY title) AS copies
  FROM movies)
WHERE rn = 1
"""

RESOLVE_REQUEST_TITLES_SQL = f"""
SELECT r.request_id, r.title, c.line_no IS NOT NULL AS matched, c.line_no, c.movie_id, c.genres
FROM title_requests r LEFT JOIN ({CLEAN_SQL}) c ON c.title = r.title
"""

TOKENS_SQL = r"regexp_extract_all(lower(genres), '[\p{L}\p{N}_]{2,}')"

TOKENIZE_GENRES_SQL = f"""
SELECT line_no, {TOKENS_SQL} AS tokens, len({TOKENS_SQL})::INT AS n_tokens FROM ({CLEAN_SQL})
"""

VOCABULARY_SQL = f"""
SELECT term, (row_number() OVER (ORDER BY term) - 1)::BIGINT AS term_id FROM (
  SELECT DISTINCT unnest({TOKENS_SQL}) AS term FROM ({CLEAN_SQL}))
"""

TERM_COUNTS_SQL = f"""
WITH cells AS (
  SELECT line_no, term, count(*) AS n FROM (
    SELECT line_no, unnest({TOKENS_SQL}) AS term FROM ({CLEAN_SQL}))
  GROUP BY line_no, term),
vocab AS ({VOCABULARY_SQL})
SELECT c.line_no, c.term, v.term_id, c.n::BIGINT AS n FROM cells c JOIN vocab v USING (term)
"""

TERM_MATRIX_SHAPE_SQL = f"""
WITH t AS (SELECT {TOKENS_SQL} AS toks FROM ({CLEAN_SQL}))
SELECT (SELECT count(*) FROM t) AS n_items,
       (SELECT count(DISTINCT x) FROM (SELECT unnest(toks) AS x FROM t)) AS n_terms,
       (SELECT coalesce(sum(len(list_distinct(toks))), 0) FROM t) AS nonzero,
       (SELECT count(*) FROM t WHERE len(toks) = 0) AS empty_items
"""

GENRE_TOKEN_FREQUENCY_SQL = f"""
WITH cells AS (
  SELECT line_no, term, count(*) AS n FROM (
    SELECT line_no, unnest({TOKENS_SQL}) AS term FROM ({CLEAN_SQL}))
  GROUP BY line_no, term)
SELECT term, sum(n)::BIGINT AS occurrences, count(*)::BIGINT AS items,
       row_number() OVER (ORDER BY sum(n) DESC, term) AS place
FROM cells GROUP BY term
"""

CATALOG_HEAD_SQL = "SELECT line_no, movie_id, title, genres FROM movies ORDER BY line_no LIMIT 5"

GENRE_DISTINCT_VALUES_SQL = "SELECT genres, min(line_no) AS first_line FROM movies GROUP BY genres"

DISTINCT_MOVIE_IDS_SQL = """
SELECT movie_id, row_number() OVER (ORDER BY movie_id) AS id_rank
FROM (SELECT DISTINCT movie_id FROM movies WHERE movie_id IS NOT NULL)
"""

GENRE_VALUE_COUNTS_SQL = """
SELECT genres, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, genres) AS place
FROM movies WHERE genres IS NOT NULL GROUP BY genres
"""

GENRE_FREQUENCY_WEIGHTS_SQL = """
WITH c AS (SELECT genres, count(*) AS n FROM movies WHERE genres IS NOT NULL GROUP BY genres
           ORDER BY n DESC, genres LIMIT 200)
SELECT genres, n, n / max(n) OVER () AS weight FROM c
"""

DISTINCT_COUNT_SQL = """
SELECT 'movie_id' AS column_name,
       count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       bool_or(movie_id IS NULL) AS has_null FROM movies
UNION ALL SELECT 'title', count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END),
       bool_or(title IS NULL) FROM movies
UNION ALL SELECT 'genres', count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END),
       bool_or(genres IS NULL) FROM movies
"""

RANGE_PARTITION_SQL = """
WITH o AS (SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS i, count(*) OVER () AS n FROM movies),
c AS (SELECT line_no, floor(i / ceil(n / 4.0))::INT AS chunk FROM o)
SELECT line_no, chunk, min(line_no) OVER (PARTITION BY chunk) AS first_line FROM c
"""


def _write(spark: SparkSession, df: DataFrame, name: str, out_path: str | None) -> DataFrame:
    path = out_path or fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def prepare_catalog(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The cleaned catalog (strict cleaning), written as a table and read back."""
    cleaned = clean.prepare_catalog(read_movies(spark, folder))
    return _write(spark, cleaned.sortWithinPartitions("pos"), "prepare_catalog", out_path)


def prepare_catalog_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient cleaning: sentinel and duplicate titles dropped, missing values kept."""
    return clean.prepare_catalog_notebook(read_movies(spark, folder))


def cleaning_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return clean.cleaning_row_counts(read_movies(spark, folder))


def cleaning_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return clean.cleaning_rejects(read_movies(spark, folder))


def dedup_titles_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    return clean.dedup_titles_keep_first(read_movies(spark, folder))


def resolve_request_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each request with the cleaned catalog item its title names exactly, if any."""
    catalog = clean.clean_catalog(read_movies(spark, folder)).select(
        "title", "line_no", "movie_id", "genres"
    )
    requests = read_title_requests(spark, folder).select("request_id", "title")
    joined = requests.join(catalog, "title", "left")
    return joined.select(
        "request_id", "title", F.col("line_no").isNotNull().alias("matched"),
        "line_no", "movie_id", "genres",
    )


def suggest_titles(requests: DataFrame, catalog: DataFrame, most: int = 5) -> DataFrame:
    """The catalog items that requested titles without an exact match probably mean.

    Titles are compared in lower case and with single spaces, and may differ by
    two edits.  Returns requested_title, rank (by distance, then line_no),
    line_no, movie_id, title, distance and n_requests.
    """
    asked = requests.where("title is not null").groupBy(F.col("title").alias("requested_title")).agg(
        F.count("*").alias("n_requests")
    )
    unknown = asked.join(catalog.select(F.col("title").alias("requested_title")), "requested_title", "left_anti").select(
        "*", normal_form(F.col("requested_title")).alias("asked")
    )
    # More items of equal spelling than can be suggested are not needed.
    items = catalog.withColumn("known", normal_form(F.col("title")))
    same = Window.partitionBy("known").orderBy("line_no")
    first_items = items.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= most)
    near = near_names(
        unknown.select(F.col("asked").alias("name")).distinct(), items.select(F.col("known").alias("name")).distinct()
    )
    found = unknown.join(near, "asked").join(first_items.select("known", "line_no", "movie_id", "title"), "known")
    order = Window.partitionBy("requested_title").orderBy("distance", "line_no")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "requested_title", "rank", "line_no", "movie_id", "title", "distance", "n_requests"
    )


def request_title_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggestions for every requested title that names no cleaned catalog item."""
    return suggest_titles(read_title_requests(spark, folder), _cleaned(spark, folder))


def _cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_catalog(read_movies(spark, folder))


def tokenize_genres(spark: SparkSession, folder: str) -> DataFrame:
    return features.tokenize(_cleaned(spark, folder))


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return features.vocabulary(_cleaned(spark, folder))


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return features.term_counts(_cleaned(spark, folder))


def term_matrix_shape(spark: SparkSession, folder: str) -> DataFrame:
    return features.term_matrix_shape(_cleaned(spark, folder))


def _terms(items: DataFrame) -> list[str]:
    """All terms in order.  They become column names, so the driver has to know them."""
    return [row.term for row in features.vocabulary(items).orderBy("term_id").toLocalIterator()]


def term_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Dense item-term matrix: line_no, title and one ``t_<term>`` column per term.

    For thousands of terms, :func:`write_term_matrix` stores narrower tables.
    """
    items = _cleaned(spark, folder)
    return features.term_matrix_wide(items, _terms(items))


def write_term_matrix(items: DataFrame, path: str, width: int = 500) -> DataFrame:
    """Store the dense item-term matrix of ``items`` in groups of ``width`` columns under ``path``.

    Every group is a table with line_no, title and its ``t_<term>`` columns.
    Returns the list of terms and tables (term, table), which is stored as ``parts``.
    """
    terms = _terms(items)
    tables = {start: f"{path}/columns-{start:06d}" for start in range(0, len(terms), width)}
    for start, table in tables.items():
        features.term_matrix_wide(items, terms[start : start + width]).write.parquet(table)
    listed = [(term, tables[i - i % width]) for i, term in enumerate(terms)]
    items.sparkSession.createDataFrame(listed, "term string, table string").write.parquet(f"{path}/parts")
    return items.sparkSession.read.parquet(f"{path}/parts")


def genre_token_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return features.genre_token_frequency(_cleaned(spark, folder))


def term_matrix_sample(
    spark: SparkSession, folder: str, n_items: int = 10, n_terms: int = 22, seed: int = 42
) -> DataFrame:
    return features.term_matrix_sample(_cleaned(spark, folder), n_items, n_terms, seed)


def catalog_head(spark: SparkSession, folder: str) -> DataFrame:
    return profile.head(read_movies(spark, folder), 5).select("line_no", "movie_id", "title", "genres")


def genre_distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    return profile.first_appearance(read_movies(spark, folder), "genres")


def distinct_movie_ids(spark: SparkSession, folder: str) -> DataFrame:
    return profile.sorted_distinct(read_movies(spark, folder), "movie_id")


def genre_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(read_movies(spark, folder), "genres")


def genre_frequency_weights(spark: SparkSession, folder: str, top: int = 200) -> DataFrame:
    return profile.frequency_weights(read_movies(spark, folder), "genres", top)


def distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_count(read_movies(spark, folder), ["movie_id", "title", "genres"])


def range_partition(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """Every movies row with its contiguous chunk (of n) in file order."""
    return range_chunks(read_movies(spark, folder).select("line_no"), n).select(
        "line_no", "chunk", "first_line"
    )

# The streamed catalog ends as the cleaned catalog without positions.
CATALOG_STREAM_PREPARE_SQL = f"SELECT line_no, movie_id, title, genres FROM ({CLEAN_SQL})"


CATALOG_SIGNATURE_STATS_SQL = f"""
WITH t AS (
  SELECT line_no, list_sort({TOKENS_SQL}) AS toks FROM ({CLEAN_SQL})),
s AS (
  SELECT len(list_distinct(toks)) AS distinct_tokens, toks::VARCHAR AS sig, count(*) AS n
  FROM t GROUP BY 1, 2)
SELECT distinct_tokens::INT AS distinct_tokens, sum(n)::BIGINT AS items,
       count(*)::BIGINT AS signatures, max(n)::BIGINT AS largest_signature
FROM s GROUP BY distinct_tokens
"""


def catalog_signature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Items, distinct token signatures and the largest signature per number of distinct tokens.

    Ranking scores pairs of signatures, so these figures size that stage
    before a run: the number of signatures, not of items, drives its cost.
    """
    items = features.with_vectors(clean.clean_catalog(read_movies(spark, folder)))
    per_sig = items.groupBy(
        F.size(F.array_distinct("tokens")).alias("distinct_tokens"), "sig"
    ).agg(F.count(F.lit(1)).alias("n"))
    return per_sig.groupBy(F.col("distinct_tokens").cast("int").alias("distinct_tokens")).agg(
        F.sum("n").cast("long").alias("items"),
        F.count(F.lit(1)).cast("long").alias("signatures"),
        F.max("n").cast("long").alias("largest_signature"),
    )
