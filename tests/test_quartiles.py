"""Exact quartiles from counts of values, also where one value fills most of the rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmatch.operators.profile import describe_numeric


@pytest.mark.parametrize("size", [1, 2, 5, 3_000])
def test_quartiles_equal_numpy(spark, size):
    rng = random.Random(size)
    rows = [(rng.choice([7, 7, 7, 7, 7, 7, 7, 7, rng.randint(-50, 50)]), rng.choice([None, rng.random()])) for _ in range(size)]
    frame = spark.createDataFrame(rows, "hot long, loose double")
    found = {row.column_name: row for row in describe_numeric([("made_up", frame)]).collect()}
    for i, name in enumerate(("hot", "loose")):
        values = [row[i] for row in rows if row[i] is not None]
        row = found[name]
        assert row.n == len(values)
        got = (row.q1, row.median, row.q3)
        assert got == pytest.approx(tuple(np.quantile(values, [0.25, 0.5, 0.75]))) if values else got == (None,) * 3


def test_a_value_in_most_rows_takes_one_row(spark):
    frame = spark.range(200_000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(5).alias("v"))
    (row,) = describe_numeric([("made_up", frame)]).collect()
    assert (row.q1, row.median, row.q3) == (5.0, 5.0, 5.0)
