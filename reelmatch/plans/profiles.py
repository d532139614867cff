"""Profiles of the source tables: schema, missing values, numeric summaries, categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmatch.operators import profile
from reelmatch.sources.tables import SCHEMAS, read_table, table_path

SCHEMA_TABLES = ("movies", "ratings", "title_requests", "movie_csv_lines", "shoppers")
NULL_COUNT_TABLES = ("movies", "ratings", "title_requests", "shoppers")
NUMERIC_TABLES = ("movies", "ratings", "shoppers")
APPROX_TABLES = ("ratings", "shoppers")


def _tables(spark: SparkSession, folder: str, names) -> list[tuple[str, DataFrame]]:
    return [(n, read_table(spark, folder, n)) for n in names]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Position, Spark type, non-null count and row count of every source column."""
    # Read without the declared schemas: the profile shows what is stored.
    stored = [(n, spark.read.parquet(table_path(folder, n))) for n in SCHEMA_TABLES]
    return _union([profile.schema_profile(df, n) for n, df in stored])


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (null, or NaN in double columns) per column."""
    return _union([profile.null_counts(df, n) for n, df in _tables(spark, folder, NULL_COUNT_TABLES)])


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Exact numeric summaries with interpolated quartiles."""
    return profile.describe_numeric(_tables(spark, folder, NUMERIC_TABLES))


def describe_numeric_approx(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Numeric summaries with approximate quartiles (rank error at most n / accuracy)."""
    return profile.describe_numeric_approx(_tables(spark, folder, APPROX_TABLES), accuracy)


def distinct_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users, movies and requested titles."""
    ratings = read_table(spark, folder, "ratings")
    requests = read_table(spark, folder, "title_requests")
    return profile.distinct_count_approx(ratings, "ratings", ["user_id", "movie_id"]).unionByName(
        profile.distinct_count_approx(requests, "title_requests", ["user_id", "title"])
    )


def shopper_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per exact value of each categorical survey column."""
    shoppers = read_table(spark, folder, "shoppers")
    return profile.category_counts(shoppers, ["education_level", "marital_status", "purchased"])


def _describe_sql(table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        v = f"{c}::DOUBLE"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count({v}) AS n, avg({v}) AS mean, "
            f"stddev_samp({v}) AS std, min({v}) AS min_value, quantile_cont({v}, 0.25) AS q1, "
            f"quantile_cont({v}, 0.5) AS median, quantile_cont({v}, 0.75) AS q3, max({v}) AS max_value "
            f"FROM {table} WHERE {c} IS NOT NULL AND NOT isnan({v})"
        )
    return "\nUNION ALL ".join(parts)


NUMERIC_COLUMNS = {
    "movies": ["line_no", "movie_id"],
    "ratings": ["user_id", "movie_id", "rating", "rated_epoch"],
    "shoppers": ["shopper_id", "age", "income"],
}

# Reference SQL (DuckDB dialect).
DESCRIBE_NUMERIC_SQL = "\nUNION ALL ".join(_describe_sql(t, c) for t, c in NUMERIC_COLUMNS.items())

SHOPPER_CATEGORY_COUNTS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*) AS n,
       row_number() OVER (ORDER BY count(*) DESC, {c}) AS place
FROM shoppers WHERE {c} IS NOT NULL GROUP BY {c}"""
    for c in ("education_level", "marital_status", "purchased")
)


def _schema_fields(name: str) -> list[tuple[str, str]]:
    fields = []
    for part in SCHEMAS[name].split(","):
        col, dtype = part.split()
        fields.append((col, dtype.lower()))
    return fields


SCHEMA_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1} AS position, "
    f"'{d}' AS data_type, count({c}) AS non_null, count(*) AS total FROM {t}"
    for t in SCHEMA_TABLES for i, (c, d) in enumerate(_schema_fields(t))
)

NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    + (f"count(*) FILTER (WHERE {c} IS NULL OR isnan({c}))" if d == "double"
       else f"count(*) FILTER (WHERE {c} IS NULL)")
    + f" AS nulls FROM {t}"
    for t in NULL_COUNT_TABLES for c, d in _schema_fields(t)
)
