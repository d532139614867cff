"""Profiling: schema, missing values, numeric summaries, distinct values, frequencies.

Every summary is an aggregate with partial (map-side) combining.  Exact
quartiles come from running counts over distinct values, which are spread by
range, so neither a column with billions of distinct values nor a value in
most of the rows has to fit in one task; the
approximate variant uses ``percentile_approx`` with a bounded sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, FractionalType, IntegralType

from reelmatch.operators.ordering import with_row_index
from reelmatch.session import ensure_checkpoint_dir

QUARTILES = (0.25, 0.5, 0.75)


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of integer or floating type (decimals excluded)."""
    return [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, (IntegralType, FractionalType))
        and not isinstance(f.dataType, DecimalType)
    ]


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _missing(df: DataFrame, col: str):
    c = F.col(col)
    dtype = df.schema[col].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def schema_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, position, data_type, non_null, total."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rm_total"),
        *[F.count(F.col(f.name)).alias(f"_rm_{i}") for i, f in enumerate(fields)],
    )
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_rm_{i}").cast("long").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.col("_rm_total").alias("total"), F.explode(rows).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", F.col("r.position").cast("int").alias("position"),
        "r.data_type", "r.non_null", F.col("total").cast("long"),
    )


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, nulls (null, or NaN for floats)."""
    counts = df.agg(*[
        F.count_if(_missing(df, c)).alias(f"_rm_{i}") for i, c in enumerate(df.columns)
    ])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_rm_{i}").cast("long").alias("nulls"))
        for i, c in enumerate(df.columns)
    ])
    return counts.select(F.explode(rows).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.nulls"
    )


def _long_numeric(df: DataFrame, table_name: str) -> DataFrame:
    """table_name, column_name, v: every present value of every numeric column."""
    cols = numeric_columns(df)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c in cols
    ])
    long = df.select(F.explode(cells).alias("x")).select("x.column_name", "x.v")
    return long.where(F.col("v").isNotNull() & ~F.isnan("v")).withColumn(
        "table_name", F.lit(table_name)
    )


def _basic_stats(long: DataFrame) -> DataFrame:
    return long.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
    )


def _all_columns(frames: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """table_name, column_name of every numeric column, including empty ones."""
    spark = frames[0][1].sparkSession
    rows = [(t, c) for t, df in frames for c in numeric_columns(df)]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def _values_at(long: DataFrame, keys: Sequence[str], wanted: Column) -> DataFrame:
    """The values of ``v`` at the places ``wanted`` in each group's sorted rows: keys, _rm_n, idx and v.

    ``wanted`` is an array of places from 0, in terms of ``_rm_n``, the
    group's number of rows.  Equal values are counted before they are sorted,
    so a value that fills most of a table takes one row.  Running counts are
    taken over ranges of values first, and then only within the ranges that
    hold a wanted place.
    """
    ensure_checkpoint_dir(long.sparkSession)
    counts = long.groupBy(*keys, "v").agg(F.count("*").alias("_rm_rows"))
    ranged = counts.repartitionByRange(*keys, "v").withColumn("_rm_range", F.spark_partition_id()).checkpoint()

    def ends(window: WindowSpec, rows: str) -> Column:
        return F.sum(rows).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    def within(end: Column, rows: str) -> Column:
        return F.filter("_rm_wanted", lambda place: (place < end) & (place >= end - F.col(rows)))

    group = Window.partitionBy(*keys)
    ranges = ranged.groupBy(*keys, "_rm_range").agg(F.sum("_rm_rows").alias("_rm_size"))
    chosen = (
        ranges.withColumns({"_rm_n": F.sum("_rm_size").over(group), "_rm_end": ends(group.orderBy("_rm_range"), "_rm_size")})
        .withColumn("_rm_wanted", wanted)
        .withColumn("_rm_wanted", within(F.col("_rm_end"), "_rm_size"))
        .where(F.size("_rm_wanted") > 0)
    )
    by_value = Window.partitionBy(*keys, "_rm_range").orderBy("v")
    inside = ranged.join(chosen, [*keys, "_rm_range"]).withColumn(
        "_rm_to", F.col("_rm_end") - F.col("_rm_size") + ends(by_value, "_rm_rows")
    )
    return inside.select(*keys, "_rm_n", "v", F.explode(within(F.col("_rm_to"), "_rm_rows")).alias("idx"))


def describe_numeric(frames: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column.

    A quartile p lies at 0-based position p * (n - 1) of the sorted values,
    linearly interpolated between its two neighbours.
    """
    long = _union_all([_long_numeric(df, t) for t, df in frames])
    stats = _basic_stats(long)
    pos = [F.lit(p) * (F.col("_rm_n") - 1) for p in QUARTILES]
    wanted = F.array_distinct(F.array(*[F.floor(x) for x in pos], *[F.ceil(x) for x in pos]))
    picks = _values_at(long, ["table_name", "column_name"], wanted).groupBy("table_name", "column_name", "_rm_n").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "v"))).alias("_rm_at")
    )

    def quantile(p: float):
        x = F.lit(p) * (F.col("_rm_n") - 1)
        lo = F.col("_rm_at")[F.floor(x)]
        hi = F.col("_rm_at")[F.ceil(x)]
        return lo + (hi - lo) * (x - F.floor(x))

    quarts = picks.select(
        "table_name", "column_name",
        quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3"),
    )
    return _finish(frames, stats, quarts)


def describe_numeric_approx(
    frames: Sequence[tuple[str, DataFrame]], accuracy: int = 10000
) -> DataFrame:
    """As :func:`describe_numeric`, with quartiles from ``percentile_approx``.

    Each quartile is a value of the column whose rank is within n / accuracy
    of the exact position.
    """
    long = _union_all([_long_numeric(df, t) for t, df in frames])
    agg = long.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.percentile_approx("v", list(QUARTILES), accuracy).alias("_rm_q"),
    )
    stats = agg.drop("_rm_q")
    quarts = agg.select(
        "table_name", "column_name",
        F.col("_rm_q")[0].alias("q1"), F.col("_rm_q")[1].alias("median"), F.col("_rm_q")[2].alias("q3"),
    )
    return _finish(frames, stats, quarts)


def _finish(frames, stats: DataFrame, quarts: DataFrame) -> DataFrame:
    out = (
        _all_columns(frames)
        .join(stats, ["table_name", "column_name"], "left")
        .join(quarts, ["table_name", "column_name"], "left")
    )
    return out.select(
        "table_name", "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "mean", "std", "min_value", "q1", "median", "q3", "max_value",
    )


def distinct_count(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column_name, distinct_values (null counted as one value), has_null."""
    agg = df.agg(*[
        e for c in cols for e in (
            F.count_distinct(F.col(c)).alias(f"_rm_d_{c}"),
            F.max(F.col(c).isNull()).alias(f"_rm_n_{c}"),
        )
    ])
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col(f"_rm_d_{c}") + F.coalesce(F.col(f"_rm_n_{c}"), F.lit(False)).cast("long"))
            .cast("long").alias("distinct_values"),
            F.coalesce(F.col(f"_rm_n_{c}"), F.lit(False)).alias("has_null"),
        )
        for c in cols
    ])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def distinct_count_approx(
    df: DataFrame, table_name: str, cols: Sequence[str], rsd: float = 0.01
) -> DataFrame:
    """table_name, column_name, estimate: HyperLogLog++ distinct counts of non-null values."""
    agg = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_rm_{i}") for i, c in enumerate(cols)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_rm_{i}").cast("long").alias("estimate"))
        for i, c in enumerate(cols)
    ])
    return agg.select(F.explode(rows).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.estimate"
    )


def value_counts(df: DataFrame, col: str, value_alias: str | None = None) -> DataFrame:
    """Rows per whole value of ``col`` (nulls left out), with place by count then value."""
    name = value_alias or col
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias(name)).agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked = with_row_index(counts, [F.col("n").desc(), F.col(name)], "place")
    return ranked.select(name, "n", (F.col("place") + 1).alias("place"))


def frequency_weights(df: DataFrame, col: str, top: int = 200) -> DataFrame:
    """The ``top`` most frequent values of ``col``, each count over the largest count."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    kept = counts.orderBy(F.col("n").desc(), F.col(col)).limit(top)
    # ``kept`` holds at most ``top`` rows.
    largest = F.max("n").over(Window.partitionBy(F.lit(0)))
    return kept.select(col, "n", (F.col("n") / largest).alias("weight"))


def first_appearance(df: DataFrame, col: str, order_col: str = "line_no") -> DataFrame:
    """Each distinct value of ``col`` (null included) with the first line carrying it."""
    return df.groupBy(col).agg(F.min(order_col).alias("first_line"))


def sorted_distinct(df: DataFrame, col: str, rank_col: str = "id_rank") -> DataFrame:
    """Distinct non-null values of ``col`` with their 1-based place in ascending order."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranked = with_row_index(distinct, [col], rank_col)
    return ranked.select(col, (F.col(rank_col) + 1).alias(rank_col))


def head(df: DataFrame, n: int = 5, order_col: str = "line_no") -> DataFrame:
    """The first ``n`` rows in ``order_col`` order."""
    return df.orderBy(order_col).limit(n)


def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column_name, value, n, place: rows per exact value of each column, nulls left out."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])
    long = df.select(F.explode(cells).alias("x")).select("x.column_name", "x.value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked = with_row_index(
        counts, [F.col("n").desc(), F.col("value")], "place", group_by=["column_name"]
    )
    return ranked.select("column_name", "value", "n", (F.col("place") + 1).alias("place"))
