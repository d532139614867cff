"""Mixing sources: targets against repeated resharing, and samples that come near them.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelmatch.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, place long, rank double"


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share by weight, hold sources at three times their size, and share the excess again."""
    order = sorted(sizes, key=lambda source: (source is None, (source or "").encode()))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    targets, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        shared = sum(weights[source] for source in free)
        shares = {source: left * weights[source] / shared for source in free}
        over = {source for source in free if shares[source] > 3 * sizes[source]}
        for source in over or free:
            targets[source] = 3.0 * sizes[source] if over else shares[source]
            left -= targets[source]
        free -= over or free
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    # One source holds most documents; "B" and "b" differ, and one source has no words.
    sources = rng.choices(["big", "b", "B", "é", None, "tiny"], [300, 40, 30, 30, 20, 4], k=1_200)
    made = [(i, "w " * int(rng.paretovariate(2) * 20), source) for i, source in enumerate(sources)]
    odd = [(5, None, "big"), (6, "", "b"), (None, "a\tb\x0bc", "B"), (7, None, "void"), (8, " ", "void"), (8, " ", "void")]
    return made + odd + made[:3]


def mixed(spark, rows, parts):
    docs = spark.createDataFrame([(*row, "x", 1, 0.5) for row in rows], SCHEMA).repartition(parts)
    return sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)


def test_mix_meets_its_targets(spark, rows):
    found = mixed(spark, rows, 4)
    sizes, by_id = defaultdict(int), defaultdict(list)
    for i, text, source in rows:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += words
        by_id[i].append((words, source))
    targets = expected_targets(sizes)
    taken = defaultdict(int)
    for i, size, source_size, target, words in found:
        source = next(s for n, s in by_id[i] if n == size and sizes[s] == source_size)
        by_id[i].remove((size, source))
        assert target == pytest.approx(targets[source])
        assert words in {0, size, 2 * size, 3 * size}
        taken[source] += words
    assert not any(by_id.values())
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, abs=max(25, 0.02 * target)), source
    assert mixed(spark, rows, 7) == found


def test_inclusion_is_fair_within_a_source(spark):
    """Documents of equal size are drawn about equally often; two sources have sizes that are not multiples."""
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source")
    )
    found = mixing.mix_sources(docs).withColumn("half", F.col("doc_id") >= 10_000)
    halves = found.groupBy("source_size", "half").agg(F.avg("taken").alias("mean"), F.first("target").alias("target")).collect()
    assert len(halves) == 4
    for row in halves:
        assert row["mean"] == pytest.approx(3 * row.target / row.source_size, abs=0.1)


def test_empty_and_wordless_tables(spark):
    assert mixed(spark, [(1, None, None), (2, "", "a")], 1) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
    assert mixed(spark, [], 1) == []
