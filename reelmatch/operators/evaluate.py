"""Evaluation of recommendation lists: genre histograms and precision at k.

A recommended item counts as relevant when its score is above
``min_score`` (default 0, i.e. it shares at least one token with the
query).  Precision is measured from the lists themselves rather than stated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.functions.text import format_percent


def tag_histogram(recs: DataFrame, query_cols: Sequence[str], tags_col: str = "genres") -> DataFrame:
    """Recommended items per exact tag string of each query, with place by count then tags."""
    keys = list(query_cols)
    counts = recs.groupBy(*keys, tags_col).agg(F.count(F.lit(1)).alias("n"))
    # At most k rows per query.
    order = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col(tags_col).asc_nulls_first())
    return counts.withColumn("place", F.row_number().over(order).cast("long"))


def precision_at_k(recs: DataFrame, query_cols: Sequence[str], min_score: float = 0.0) -> DataFrame:
    """returned, relevant, precision and precision_pct per query."""
    per = recs.groupBy(*query_cols).agg(
        F.count(F.lit(1)).alias("returned"),
        F.count_if(F.col("score") > F.lit(min_score)).alias("relevant"),
    )
    precision = F.try_divide(F.col("relevant").cast("double"), F.col("returned").cast("double"))
    return per.select(
        *query_cols,
        F.col("returned").cast("long"),
        F.col("relevant").cast("long"),
        precision.alias("precision"),
        format_percent(precision).alias("precision_pct"),
    )


def precision_summary(per_query: DataFrame, weight_col: str) -> DataFrame:
    """n_queries, mean_precision, full_queries and precision_pct over precision per list.

    ``weight_col`` is the number of queries that share a list.
    """
    weight = F.col(weight_col)
    out = per_query.where(F.col("returned") > 0).agg(
        F.coalesce(F.sum(weight), F.lit(0)).cast("long").alias("n_queries"),
        F.try_divide(F.sum(F.col("precision") * weight), F.sum(weight)).alias("mean_precision"),
        F.coalesce(F.sum(F.when(F.col("precision") == 1.0, weight)), F.lit(0)).cast("long").alias("full_queries"),
    )
    return out.withColumn("precision_pct", format_percent("mean_precision"))
