"""Fixed schemas and readers for the five source tables.

Tables are read with a declared schema rather than an inferred one, so a
malformed or evolving file fails loudly instead of silently changing types.
Each table lives in ``<folder>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MOVIES_SCHEMA = "line_no BIGINT, movie_id BIGINT, title STRING, genres STRING"
RATINGS_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_epoch BIGINT, "
    "received_at TIMESTAMP"
)
TITLE_REQUESTS_SCHEMA = (
    "request_id BIGINT, user_id BIGINT, requested_at TIMESTAMP, title STRING"
)
MOVIE_CSV_LINES_SCHEMA = (
    "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING"
)
SHOPPERS_SCHEMA = (
    "shopper_id BIGINT, age BIGINT, income BIGINT, education_level STRING, "
    "marital_status STRING, purchased STRING"
)

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "title_requests": TITLE_REQUESTS_SCHEMA,
    "movie_csv_lines": MOVIE_CSV_LINES_SCHEMA,
    "shoppers": SHOPPERS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``folder`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ratings")


def read_title_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "title_requests")


def read_movie_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_csv_lines")


def read_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shoppers")


def _hadoop_path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and from the root."""
    found, files = _hadoop_path(spark, path)
    return files.makeQualified(found).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    found, files = _hadoop_path(spark, path)
    return files.exists(found) and files.getFileStatus(found).isDirectory()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder in order; none where it does not exist."""
    found, files = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(found)) if files.exists(found) else []


def finished_write(spark: SparkSession, path: str) -> str | None:
    """The first folder under ``path`` that a write has finished, by its success marker.

    Writers that may be killed and run again write each attempt to a new
    folder under ``path``; what an unfinished attempt left is never read.
    """
    for name in folder_names(spark, path):
        if "_SUCCESS" in folder_names(spark, f"{path}/{name}"):
            return f"{path}/{name}"
    return None


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a stream of parquet files.

    ``path`` is a folder of parquet files that all belong to the table, or one
    parquet file, of which only that file is picked up.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not is_folder(spark, path):
        folder, file = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.parquet(path)
