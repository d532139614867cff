"""A wide item-term matrix stored in groups of columns equals the sparse counts.  Items are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelmatch.operators import features
from reelmatch.plans.catalog import write_term_matrix


def test_groups_of_columns_hold_every_count(spark, tmp_path):
    items = spark.range(40).select(
        F.col("id").alias("line_no"),
        F.concat(F.lit("Title "), "id").alias("title"),
        F.concat(F.lit("drama|drama|tag"), F.col("id") % 23).alias("genres"),
    )
    parts = write_term_matrix(items, str(tmp_path), width=5).collect()
    assert len(parts) == 24 and len({row.table for row in parts}) == 5
    found = set()
    for part in parts:
        column = F.col(f"t_{part.term}")
        for row in spark.read.parquet(part.table).where(column > 0).select("line_no", column.alias("n")).collect():
            found.add((row.line_no, part.term, row.n))
    counts = features.term_counts(items).select("line_no", "term", "n").collect()
    assert found == set(map(tuple, counts))
