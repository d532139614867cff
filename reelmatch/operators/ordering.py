"""Distributed positions: the place of each row in a total order.

A plain ``row_number()`` over an unpartitioned window moves the whole table
into one task.  Instead the rows are range-partitioned on the sort keys,
sorted inside each partition, and numbered locally; a small table of
per-partition row counts (one row per partition, or per partition and group)
is prefix-summed and joined back to turn local numbers into global ones.

Range partition bounds come from sampling, and the sample is seeded by the
id of the RDD being sampled, so two evaluations of the same plan may split
the rows differently.  The numbered rows are therefore checkpointed (to the
session's checkpoint folder) before the counts are taken: the counts and the
rows then come from one materialised copy, and a lost executor cannot
re-split them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmatch.session import ensure_checkpoint_dir

_PID = "_rm_pid"
_MID = "_rm_mid"
_CNT = "_rm_cnt"
_FIRST = "_rm_first"
_BEFORE = "_rm_before"


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_row_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str = "idx",
    group_by: Sequence[str] = (),
    size_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``index_col``: the 0-based place of each row in ``order_by`` order.

    With ``group_by`` the place restarts at 0 in every group.  ``size_col``,
    when given, receives the number of rows of the row's group (or of the
    table).  Rows that tie on every sort key get consecutive places in an
    unspecified order, so callers that need a deterministic result give a
    unique key as the last sort column.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    groups = list(group_by)
    keys = [*_as_cols(groups), *_as_cols(order_by)]
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges; merged partitions stay contiguous and in order.
    ranged = (
        df.repartitionByRange(num_partitions, *keys) if num_partitions
        else df.repartitionByRange(*keys)
    )
    tagged = (
        ranged.sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    stats = tagged.groupBy(_PID, *groups).agg(
        F.count(F.lit(1)).alias(_CNT), F.min(_MID).alias(_FIRST)
    )
    before = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.withColumn(_BEFORE, F.coalesce(F.sum(_CNT).over(before), F.lit(0)))
    keep = [_PID, *groups, _BEFORE, _FIRST]
    if size_col:
        stats = stats.withColumn(size_col, F.sum(_CNT).over(Window.partitionBy(*groups)))
        keep.append(size_col)
    stats = stats.select(*keep)
    if not groups:
        # One row per partition: a table whose size is bounded by the
        # partition count, so it is always safe to broadcast.
        stats = F.broadcast(stats)
    out = tagged.join(stats, [_PID, *groups])
    out = out.withColumn(index_col, F.col(_BEFORE) + F.col(_MID) - F.col(_FIRST))
    return out.drop(_PID, _MID, _BEFORE, _FIRST)


def range_chunks(
    df: DataFrame, n_chunks: int, order_col: str = "line_no"
) -> DataFrame:
    """Split rows into contiguous chunks of ``ceil(N / n_chunks)`` rows in order.

    Adds ``chunk`` (0-based) and ``first_line``, the smallest ``order_col``
    value in the chunk.  The result depends only on the order, not on how
    the input is stored or split.
    """
    if n_chunks < 1:
        raise ValueError("n_chunks must be at least 1")
    indexed = with_row_index(df, [order_col], "_rm_i", size_col="_rm_n")
    size = F.ceil(F.col("_rm_n") / F.lit(n_chunks))
    chunked = indexed.withColumn("chunk", F.floor(F.col("_rm_i") / size).cast("int"))
    firsts = chunked.groupBy("chunk").agg(F.min(order_col).alias("first_line"))
    # At most n_chunks rows.
    return chunked.join(F.broadcast(firsts), "chunk").drop("_rm_i", "_rm_n")
