"""Catalog cleaning: missing values, the '-' sentinel, duplicate titles.

Strict cleaning runs, in this order: drop rows with a missing
title or genre string, drop rows whose genre string is exactly ``-``, keep
the first row (smallest ``line_no``) of every title, renumber the survivors
densely in file order.  The order matters: a title whose first row was
removed by an earlier step survives through its next remaining row.

Titles are compared exactly as stored (case, spaces, code points).  Keeping
the first row uses ``min_by`` in a hash aggregate, so a title that holds a
large share of the rows is reduced on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmatch.operators.ordering import with_row_index

SENTINEL = "-"


def drop_missing(df: DataFrame, cols: Sequence[str] = ("title", "genres")) -> DataFrame:
    """Rows where none of ``cols`` is null."""
    return df.where(reduce(and_, [F.col(c).isNotNull() for c in cols]))


def drop_sentinel(df: DataFrame, col: str = "genres", sentinel: str = SENTINEL) -> DataFrame:
    """Rows whose ``col`` is not exactly ``sentinel``; null values are kept."""
    return df.where(~F.col(col).eqNullSafe(F.lit(sentinel)))


def keep_first(
    df: DataFrame, key: str = "title", order_col: str = "line_no", copies_col: str | None = None
) -> DataFrame:
    """One row per ``key`` value (null is one value): the one with smallest ``order_col``.

    ``copies_col`` optionally receives the number of rows sharing the key.
    """
    cols = df.columns
    aggs = [F.min_by(F.struct(*cols), F.col(order_col)).alias("_rm_row")]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    out = df.groupBy(key).agg(*aggs)
    keep = [F.col(f"_rm_row.{c}").alias(c) for c in cols]
    if copies_col:
        keep.append(F.col(copies_col))
    return out.select(*keep)


def with_position(df: DataFrame, order_col: str = "line_no", pos_col: str = "pos") -> DataFrame:
    """Add ``pos``: the dense 0-based position of each row in ``order_col`` order."""
    return with_row_index(df, [order_col], pos_col)


def clean_catalog(movies: DataFrame) -> DataFrame:
    """The strictly cleaned catalog, without positions."""
    return keep_first(drop_sentinel(drop_missing(movies, ["title", "genres"])), "title")


def notebook_catalog(movies: DataFrame) -> DataFrame:
    """Lenient cleaning: sentinel dropped, first row per title; missing values stay."""
    return keep_first(drop_sentinel(movies), "title")


def prepare_catalog(movies: DataFrame) -> DataFrame:
    """Cleaned catalog with dense positions: pos, line_no, movie_id, title, genres."""
    return with_position(clean_catalog(movies)).select(
        F.col("pos").cast("long"), "line_no", "movie_id", "title", "genres"
    )


def prepare_catalog_notebook(movies: DataFrame) -> DataFrame:
    """Lenient cleaning with dense positions: pos, line_no, title, genres."""
    return with_position(notebook_catalog(movies)).select(
        F.col("pos").cast("long"), "line_no", "title", "genres"
    )


def _distinct_with_null(col: str):
    """Distinct values of ``col``, counting null as one value when present."""
    return F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("long"))


def cleaning_row_counts(movies: DataFrame) -> DataFrame:
    """Rows, distinct titles and distinct genre strings after each cleaning step."""
    no_missing = drop_missing(movies, ["title", "genres"])
    no_sentinel = drop_sentinel(no_missing)
    dedup = keep_first(no_sentinel, "title")
    stages = [("raw", 1, movies), ("no_missing", 2, no_missing),
              ("no_sentinel", 3, no_sentinel), ("dedup", 4, dedup)]
    parts = [
        df.agg(
            F.lit(name).alias("stage"),
            F.lit(step).alias("step"),
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(_distinct_with_null("title"), F.lit(0)).cast("long").alias("n_titles"),
            F.coalesce(_distinct_with_null("genres"), F.lit(0)).cast("long").alias("n_genres"),
        )
        for name, step, df in stages
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaning_rejects(movies: DataFrame) -> DataFrame:
    """Every row strict cleaning removes, with the step that removed it.

    ``kept_line`` is the line of the row kept for the title when the reason
    is ``duplicate_title``.
    """
    reason = (
        F.when(F.col("title").isNull() | F.col("genres").isNull(), F.lit("missing"))
        .when(F.col("genres") == F.lit(SENTINEL), F.lit("sentinel"))
    )
    flagged = movies.withColumn("reason", reason)
    early = flagged.where(F.col("reason").isNotNull()).withColumn(
        "kept_line", F.lit(None).cast("long")
    )
    eligible = flagged.where(F.col("reason").isNull()).drop("reason")
    kept = eligible.groupBy("title").agg(F.min("line_no").alias("kept_line"))
    dups = (
        eligible.join(kept, "title")
        .where(F.col("line_no") != F.col("kept_line"))
        .withColumn("reason", F.lit("duplicate_title"))
    )
    cols = ["line_no", "movie_id", "title", "genres", "reason", "kept_line"]
    return early.select(*cols).unionByName(dups.select(*cols))


def dedup_titles_keep_first(movies: DataFrame) -> DataFrame:
    """Earliest row per title of the raw catalog, with the number of rows per title."""
    return keep_first(movies, "title", copies_col="copies").select(
        "line_no", "movie_id", "title", "genres", F.col("copies").cast("long")
    )
