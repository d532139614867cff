"""Mixing sources to target weights by Pareto order sampling.

Sources share the size of the whole corpus (in words) by weight, but none
takes more than ``MOST_COPIES`` times its own size; what is over is shared
again among the others.  A source's target then decides how often each of its
documents is taken: whole copies are certain, and the part of the target left
over is drawn as a sample.

In that sample documents are ranked by random odds divided by their inclusion
odds, and taken from the top until the words left over are reached.  Inclusion
odds follow from the left-over share of the source.  They are lower the more
of the words left over a document would take by itself, so that one very long
document rarely decides what a small source gives.  A document that no
longer fits is passed over for the next ones that do.

A source may hold most of the corpus, so its ranking is not sorted in one
place: ranks are counted in ``BINS`` equal bins, and only the documents around
the bin where the sample ends are looked at one by one.

The random numbers are hashes of doc_id and text, so a run can be repeated.  A
null text has no words, a null source is a source of its own and comes last,
and every row is a document, repeated ids included.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmatch.llm.tables import checkpointed, read_corpus_table, ship_package
from reelmatch.operators.ordering import with_row_index

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BINS = 1 << 16
# Documents looked at one by one after the sample of a source is nearly full.
FILLERS = 256
SEED = 29
RESULT = ["doc_id", "size", "source_size", "target", "taken"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size), which repeat ``weights`` in order.

    Returns source, place, source_size and target.  A target is ``level *
    weight`` or the cap, if that is lower.  The level is raised until all
    targets together are as large as the corpus.
    """
    ordered = with_row_index(sizes, [F.asc_nulls_last("source")], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    sources = checkpointed(ordered.withColumns({"weight": weight, "most": MOST_COPIES * F.col("source_size")}))
    level = 0.0
    while True:
        capped = F.col("weight") * F.lit(level) > F.col("most")
        total, held, shared = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(capped, F.col("most")).otherwise(0)),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))),
        ).first()
        if not shared or (total - held) / shared <= level * (1 + 1e-12):
            break
        level = (total - held) / shared
    target = F.least(F.col("weight") * F.lit(level), F.col("most").cast("double"))
    return sources.select("source", "place", "source_size", target.alias("target"))


def sample_ends(ranked: DataFrame) -> DataFrame:
    """Where the sample of each source (``place``) ends, from sums over bins of its ranking.

    Documents before ``first_bin`` are drawn.  Those up to ``last_bin``, at
    least FILLERS if there are as many, may fill the ``gap`` in words.
    """
    bins = ranked.where("bin is not null").groupBy("place", "left_over", "bin").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")
    )
    # At most BINS rows for each source.
    before = Window.partitionBy("place").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    after = (
        bins.withColumns({name: F.coalesce(F.sum(name).over(before), F.lit(0)) for name in ("words", "rows")})
        .withColumn("gap", F.col("left_over") - F.col("words"))
        .withColumn("next_gap", F.lead("gap", 1, 0.0).over(Window.partitionBy("place").orderBy("bin")))
        .where("next_gap <= 0")
        .withColumn("passed", F.col("rows") - F.min("rows").over(Window.partitionBy("place")))
    )
    return after.groupBy(F.col("place").alias("end_place")).agg(
        F.min("bin").alias("first_bin"),
        F.max(F.when(F.col("passed") < FILLERS, F.col("bin"))).alias("last_bin"),
        F.max("gap").alias("gap"),
    )


def fill_gap(frame: pd.DataFrame) -> pd.DataFrame:
    """Draw the documents of one source that still fit, in rank order, then the one that comes closest."""
    frame = frame.sort_values(["rank", "doc_id", "size"], kind="stable")
    gap = float(frame["gap"].iloc[0])
    sizes, drawn = frame["size"].to_numpy(), np.zeros(len(frame), np.int64)
    for i, size in enumerate(sizes.tolist()):
        if size <= gap:
            drawn[i] = 1
            gap -= size
    misses = np.where(drawn == 0, np.abs(sizes - gap), np.inf)
    if misses.min() < gap:
        drawn[misses.argmin()] = 1
    frame["taken"] = sizes * (frame["copies"].to_numpy() + drawn)
    return frame[RESULT]


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """How many words of every row of ``docs`` the mix takes, repeats counted.

    Returns doc_id, size, source_size, target (of its source) and taken.
    """
    ship_package(docs.sparkSession)
    sized = checkpointed(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            word_count(F.col("text")).alias("size"),
            F.xxhash64("doc_id", "text", F.lit(SEED)).alias("hash"),
        )
    )
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    # The small addition keeps a target of exactly n times its source at n whole copies.
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size") + 1e-9), F.lit(0))
    plans = targets.withColumn("copies", copies).withColumn(
        "left_over", F.col("target") - F.col("copies") * F.col("source_size")
    )
    # A number from 0 to 1 in the order of random odds over inclusion odds.
    uniform = (F.shiftrightunsigned("hash", 12) + 0.5) / float(1 << 52)
    odds = F.try_divide(F.col("left_over"), F.col("source_size") - F.col("left_over")) / (
        1 + F.try_divide("size", "left_over")
    )
    ranked = (
        sized.join(plans.withColumnRenamed("source", "own_source"), F.col("source").eqNullSafe(F.col("own_source")))
        .withColumn("rank", F.when((F.col("left_over") > 0) & (F.col("size") > 0), uniform / (uniform + (1 - uniform) * odds)))
        .withColumn("bin", F.floor(F.col("rank") * BINS).cast("int"))
    )
    placed = ranked.join(sample_ends(ranked), F.col("place") == F.col("end_place"), "left")
    at_end = F.coalesce(F.col("bin").between(F.col("first_bin"), F.col("last_bin")), F.lit(False))
    drawn = F.coalesce(F.col("bin") < F.col("first_bin"), F.lit(False)).cast("long")
    settled = placed.where(~at_end).withColumn("taken", F.col("size") * (F.col("copies") + drawn))
    kind = docs.schema["doc_id"].dataType.simpleString()
    filled = placed.where(at_end).groupBy("place").applyInPandas(
        fill_gap, f"doc_id {kind}, size long, source_size long, target double, taken long"
    )
    return settled.select(*RESULT).unionByName(filled)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all documents takes from each of them."""
    return mix_sources(read_corpus_table(spark, folder, "documents"))
