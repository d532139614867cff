"""Catalog CSV export jobs: parse the export lines, quarantine bad ones, append to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.operators.clean import drop_missing, drop_sentinel, keep_first
from reelmatch.operators.ordering import with_row_index
from reelmatch.session import fresh_path
from reelmatch.sources.csv_files import read_text_lines
from reelmatch.sources.csv_lines import MISSING_MARKERS, csv_rejects, csv_rows
from reelmatch.sources.tables import read_movie_csv_lines, read_movies

_MARKERS_SQL = ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS)
_Q = r'"(?:[^"]|"")*"'
_F = r'(?:"(?:[^"]|"")*"|[^",]*)'

# Reference SQL (DuckDB dialect).
CSV_LINES_SQL = rf"""
t AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 0
              THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{{FEFF}}', '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM movie_csv_lines),
c AS (
  SELECT *,
    CASE WHEN NOT regexp_full_match(text, '{_F}(?:,{_F})*') THEN 'bad_quote'
         WHEN len(string_split(regexp_replace(text, '{_Q}', '', 'g'), ',')) <> 3 THEN 'field_count'
         WHEN NOT regexp_full_match(
              CASE WHEN starts_with(regexp_extract(text, '^({_F})', 1), '"')
                   THEN replace(regexp_extract(regexp_extract(text, '^({_F})', 1), '^"(.*)"$', 1), '""', '"')
                   ELSE regexp_extract(text, '^({_F})', 1) END, '-?[0-9]+') THEN 'bad_id'
    END AS reason
  FROM t WHERE text <> '' AND text <> 'movieId,title,genres'),
f AS (
  SELECT file_name, line_no,
         regexp_extract(text, '^({_F}),({_F}),({_F})$', 1) AS f1,
         regexp_extract(text, '^({_F}),({_F}),({_F})$', 2) AS f2,
         regexp_extract(text, '^({_F}),({_F}),({_F})$', 3) AS f3
  FROM c WHERE reason IS NULL),
u AS (
  SELECT file_name, line_no,
    CASE WHEN starts_with(f1, '"') THEN replace(regexp_extract(f1, '^"(.*)"$', 1), '""', '"') ELSE f1 END AS f1,
    CASE WHEN starts_with(f2, '"') THEN replace(regexp_extract(f2, '^"(.*)"$', 1), '""', '"') ELSE f2 END AS f2,
    CASE WHEN starts_with(f3, '"') THEN replace(regexp_extract(f3, '^"(.*)"$', 1), '""', '"') ELSE f3 END AS f3
  FROM f),
rows AS (
  SELECT file_name, line_no, try_cast(f1 AS BIGINT) AS movie_id,
         CASE WHEN f2 IN ({_MARKERS_SQL}) THEN NULL ELSE f2 END AS title,
         CASE WHEN f3 IN ({_MARKERS_SQL}) THEN NULL ELSE f3 END AS genres
  FROM u)
"""

CSV_SCAN_SQL = "WITH " + CSV_LINES_SQL + "SELECT * FROM rows"

CSV_QUARANTINE_SQL = "WITH " + CSV_LINES_SQL + (
    "SELECT file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL"
)

CATALOG_CONCAT_SQL = "WITH " + CSV_LINES_SQL + """
, both_sources AS (
  SELECT 1 AS source, NULL AS file_name, line_no, movie_id, title, genres FROM movies
  UNION ALL
  SELECT 2, file_name, line_no, movie_id, title, genres FROM rows)
SELECT row_number() OVER (ORDER BY source, file_name, line_no) AS seq, source::INT AS source,
       movie_id, title, genres
FROM both_sources
"""


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the catalog CSV exports, missing markers mapped to null."""
    return csv_rows(read_movie_csv_lines(spark, folder))


def csv_quarantine(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Malformed export lines with their reason, written to their own table."""
    path = out_path or fresh_path(spark, "csv_quarantine")
    csv_rejects(read_movie_csv_lines(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def concat_catalogs(movies: DataFrame, exported: DataFrame) -> DataFrame:
    """Append the export rows to the catalog by column name, numbered source-then-file order."""
    first = movies.select(
        F.lit(1).alias("source"), F.lit(None).cast("string").alias("file_name"),
        "line_no", "movie_id", "title", "genres",
    )
    second = exported.select(
        F.lit(2).alias("source"), "file_name", "line_no", "movie_id", "title", "genres"
    )
    both = first.unionByName(second)
    ranked = with_row_index(both, ["source", "file_name", "line_no"], "seq")
    return ranked.select(
        (F.col("seq") + 1).alias("seq"), F.col("source").cast("int"), "movie_id", "title", "genres"
    )


def catalog_concat(spark: SparkSession, folder: str) -> DataFrame:
    return concat_catalogs(read_movies(spark, folder), csv_scan(spark, folder))


def import_catalog(spark: SparkSession, path: str, out_path: str | None = None) -> DataFrame:
    """Import catalog CSV files: a file, or all files under a folder.

    Malformed lines go to the table ``quarantine`` with their reasons.  The
    other rows of all files together are cleaned like the catalog (missing
    values, the sentinel, repeated titles) and written to the table
    ``catalog`` in the order of file names and lines: pos, file_name,
    movie_id, title, genres.
    """
    root = out_path or fresh_path(spark, "import_catalog")
    lines = read_text_lines(spark, path)
    csv_rejects(lines).write.parquet(f"{root}/quarantine")
    rows = csv_rows(lines).withColumn("origin", F.struct("file_name", "line_no"))
    kept = keep_first(drop_sentinel(drop_missing(rows)), "title", "origin")
    placed = with_row_index(kept, ["file_name", "line_no"], "pos")
    placed.select(F.col("pos").cast("long"), "file_name", "movie_id", "title", "genres").write.parquet(f"{root}/catalog")
    return spark.read.parquet(f"{root}/catalog")
