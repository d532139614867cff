"""Lines of text files in file order, however Spark splits and groups the files.

Spark reads large files in blocks and small ones together, and rows carry no
line number.  Each line is therefore stored with its file, the start of its
block and its place in the block.  Counting the lines of every block then gives
the line number, without sorting the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmatch.session import fresh_path
from reelmatch.sources.tables import is_folder, qualified


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a UTF-8 text file, or of all files under a folder.

    Returns file_name (the path under the folder, or the file's own name),
    line_no (from 0 in each file) and line.  Only a newline ends a line.  As
    usual in Spark, files whose name starts with a dot or underscore are
    left out, and so is a byte-order mark at the start of a file.
    """
    full = qualified(spark, path)
    root = full if is_folder(spark, path) else full.rsplit("/", 1)[0]
    # File paths are percent-encoded, in which a plus sign stands for itself.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    without_scheme = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
    below = F.regexp_replace(decoded, without_scheme, "")
    prefix = F.length(F.regexp_replace(F.lit(root.rstrip("/")), without_scheme, "")) + 2
    read = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    stored = fresh_path(spark, "text_lines")
    read.select(
        F.substr(below, prefix).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    ).write.parquet(stored)
    lines = spark.read.parquet(stored)
    # One row for each block of a file.
    blocks = lines.groupBy("file_name", "block").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first"))
    return lines.join(starts, ["file_name", "block"]).select(
        "file_name", (F.col("start") + F.col("place")).alias("line_no"), "line"
    )
