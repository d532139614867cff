"""Language identification that fuses text with what a page says about itself.

The languages are those of the labelled rows that the text model is fitted on.
One more, unknown, stands for all others: it finds every trigram equally likely.
The posterior of each language multiplies four pieces of evidence:

* the text's likelihood under a model of hashed byte trigrams;
* the declared language (a markup attribute or a feed's own label), trusted
  to be right with probability ``DECLARED_RIGHT``;
* the address suffix, by how often each language occurs under it;
* a prior for the host, smoothed towards the prior of its parent domain,
  which is smoothed towards that of the whole table.

Counts for suffixes, hosts and parents are grouped sums of the languages that
the texts alone suggest, over all rows.

A row is rejected (``kept`` false, no language) when its text is null or has
no letters, or when no known language reaches ``LEAST_PROBABILITY``.  A model that
was fitted on no labelled row knows no language; rows with letters are then kept
without one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.llm.tables import checkpointed, read_corpus_table, ship_package, without_ids

# Codes for texts of no, several or undetermined languages.
NO_LANGUAGE = ("mis", "mul", "und", "zxx")
TRIGRAM_BUCKETS = 1 << 16
# Labelled rows of each language that the text model is fitted on, about.
TRAINING_ROWS = 2_000
HASHES = 1 << 40
# How much likelier than in an even spread a known language's trigrams are at least, as a logarithm.
KNOWN_GAIN = 1.0
# Neighbouring trigrams share two of three bytes, so each counts a third.
TRIGRAM_WEIGHT = 1 / 3
DECLARED_RIGHT = 0.9
HOST_STRENGTH = 20.0
LEAST_PROBABILITY = 0.5


def trigram_buckets(text: str) -> np.ndarray:
    """Hash buckets of the byte trigrams of a lower-cased text, spaces around it included."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    return ((data[:-2] * 0x9E3779B1 + data[1:-1] * 0x85EBCA6B + data[2:] * 0xC2B2AE35) >> 16).astype(np.int64)


class TextModel(NamedTuple):
    """Log probability per trigram bucket, one row for each language and a last one for unknown."""

    languages: tuple[str, ...]
    logs: np.ndarray


def language_code(declared: str) -> Column:
    """The language of a label such as ``fr`` or ``fr-CA``, null if it names none."""
    code = F.regexp_extract(F.lower(declared), r"^([a-z]{2,3})(?:[-_].*)?$", 1)
    return F.when(~code.isin("", *NO_LANGUAGE), code)


def fit_text_model(labelled: DataFrame) -> TextModel:
    """The text model of all languages that ``labelled`` (text, declared and row_id) has.

    Of a language with many rows, those with the smallest hash of their id are used.
    """
    rows = labelled.select("row_id", "text", language_code("declared").alias("declared"))
    rows = rows.where("row_id is not null and declared is not null")
    sizes = dict(rows.groupBy("declared").count().orderBy("declared").collect())
    languages = tuple(sizes)
    counts = np.full((len(languages), TRIGRAM_BUCKETS), 0.5)
    if languages:
        least = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, int(HASHES * min(1, TRAINING_ROWS / n)))])
        chosen = F.pmod(F.xxhash64("row_id"), F.lit(HASHES)) < least[F.col("declared")]
        sample = rows.where(chosen & F.col("text").isNotNull()).select("declared", "text")

        def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts = np.zeros((len(languages), TRIGRAM_BUCKETS), np.int64)
            for frame in frames:
                for language, text in zip(frame["declared"], frame["text"], strict=True):
                    counts[languages.index(language)] += np.bincount(trigram_buckets(text), minlength=TRIGRAM_BUCKETS)
            language, bucket = counts.nonzero()
            yield pd.DataFrame({"language": language, "bucket": bucket, "n": counts[language, bucket]})

        found = sample.mapInPandas(count, "language int, bucket int, n long").groupBy("language", "bucket").sum("n")
        for language, bucket, n in found.toPandas().itertuples(index=False):
            counts[language, bucket] += n
    known = np.log(counts / counts.sum(axis=1, keepdims=True))
    unknown = np.full((1, TRIGRAM_BUCKETS), KNOWN_GAIN - np.log(TRIGRAM_BUCKETS))
    return TextModel(languages, np.concatenate([known, unknown]).astype(np.float32))


def text_evidence(rows: DataFrame, model: TextModel) -> DataFrame:
    """``rows`` without text but with ``evidence``: a log likelihood per language, null without letters."""
    shared = rows.sparkSession.sparkContext.broadcast(model.logs)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for frame in frames:
            evidence = []
            for text in frame.pop("text"):
                if not text or not any(map(str.isalpha, text)):
                    evidence.append(None)
                    continue
                counts = np.bincount(trigram_buckets(text), minlength=TRIGRAM_BUCKETS)
                used = np.flatnonzero(counts)
                total = TRIGRAM_WEIGHT * (model[:, used] @ counts[used])
                evidence.append(total - total.max())
            yield frame.assign(evidence=evidence)

    kinds = [f"{field.name} {field.dataType.simpleString()}" for field in rows.schema if field.name != "text"]
    return rows.mapInPandas(score, ", ".join([*kinds, "evidence array<double>"]))


def _normalised(logs: Column) -> Column:
    """Probabilities from an array of log weights."""
    weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(weights, lambda x: x / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def _language_sums(likely: DataFrame, count: int, *keys: str) -> DataFrame:
    """How many rows of each group suggest each of ``count`` languages, as an array ``n``."""
    sums = [F.sum(F.col("likely")[i]) for i in range(count)]
    return likely.groupBy(*keys).agg(F.array(*sums).alias("n"))


def _smoothed(counts: Column, towards: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, towards, lambda n, p: (n + HOST_STRENGTH * p) / (total + HOST_STRENGTH))


def identify_languages(rows: DataFrame, model: TextModel) -> DataFrame:
    """The language of each row, from text, declared, suffix and host.

    ``rows`` has row_id, text, declared, suffix and host, of which any may be
    null.  The result has row_id, language, probability and kept, one row per
    row.
    """
    ship_package(rows.sparkSession)
    languages, count = model.languages, len(model.languages) + 1
    parent = F.coalesce(F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1), F.lit(""))
    code = language_code("declared")
    named = F.when(code.isin(*languages), code).otherwise(F.lower(F.substring("declared", 1, 2)))
    known = rows.select(
        "row_id", "text", named.alias("declared"),
        F.coalesce("suffix", F.lit("")).alias("suffix"),
        F.coalesce("host", F.lit("")).alias("host"),
        parent.alias("parent"),
    )
    scored = checkpointed(text_evidence(known, model))
    likely = scored.where("evidence is not null").withColumn("likely", _normalised(F.col("evidence")))

    by_host = checkpointed(_language_sums(likely, count, "host", "parent", "suffix"))
    again = by_host.withColumnRenamed("n", "likely")
    even = F.array(*[F.lit(1 / count)] * count)
    overall = _language_sums(again, count).select(_smoothed(F.col("n"), even).alias("overall"))
    suffixes = _language_sums(again, count, "suffix").join(F.broadcast(overall)).select(
        F.col("suffix").alias("of_suffix"),
        F.zip_with(_smoothed(F.col("n"), F.col("overall")), "overall", lambda p, q: F.log(p / q)).alias("suffix_logs"),
    )
    parents = _language_sums(again, count, "parent").join(F.broadcast(overall)).select(
        F.col("parent").alias("of_parent"), _smoothed(F.col("n"), F.col("overall")).alias("parent_prior")
    )
    hosts = (
        by_host.join(parents, F.col("parent") == F.col("of_parent"))
        .join(suffixes, F.col("suffix") == F.col("of_suffix"))
        .select(
            F.struct("host", "parent", "suffix").alias("place"),
            F.zip_with(
                _smoothed(F.col("n"), F.col("parent_prior")), "suffix_logs", lambda p, s: F.log(p) + s
            ).alias("place_logs"),
        )
    )
    wrong = (1 - DECLARED_RIGHT) / max(1, len(languages))
    declared = F.array(
        *[
            F.when(
                F.col("declared").isin(*languages),
                F.log(F.when(F.col("declared") == language, DECLARED_RIGHT).otherwise(wrong)),
            )
            .otherwise(0.0)
            for language in (*languages, "unknown")
        ]
    )
    place = F.struct("host", "parent", "suffix")
    fused = scored.join(hosts, place == F.col("place"), "left").select(
        "row_id",
        _normalised(
            F.zip_with(
                F.zip_with("evidence", declared, lambda a, b: a + b), "place_logs", lambda a, b: a + b
            )
        ).alias("posterior"),
    )
    best = F.array_max("posterior")
    names = F.array(*map(F.lit, languages), F.lit(None).cast("string"))
    language = F.when(best >= LEAST_PROBABILITY, names[(F.array_position("posterior", best) - 1).cast("int")])
    kept = language.isNotNull() if languages else best > 0
    return fused.select(
        "row_id",
        language.alias("language"),
        best.alias("probability"),
        F.coalesce(kept, F.lit(False)).alias("kept"),
    )


def _document_rows(docs: DataFrame) -> DataFrame:
    """Documents as rows to identify: their feed stands for the host."""
    return docs.select(
        F.col("doc_id").alias("row_id"), "text", F.col("lang").alias("declared"),
        F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"),
    )


def label_languages(docs: DataFrame) -> DataFrame:
    """doc_id, language, probability and kept for every row of ``docs``."""
    ship_package(docs.sparkSession)
    rows = _document_rows(docs)
    return identify_languages(rows, fit_text_model(rows)).withColumnRenamed("row_id", "doc_id")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose language is rejected.

    Rows that share a doc_id stay if any of them is kept; rows without an id stay.
    """
    labels = label_languages(docs).where("doc_id is not null")
    dropped = labels.groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
    return without_ids(docs, dropped, "unidentified")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return label_languages(read_corpus_table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, with the text model fitted on documents."""
    ship_package(spark)
    model = fit_text_model(_document_rows(read_corpus_table(spark, folder, "documents")))
    markup = r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&[#\w]+;"
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    pages = read_corpus_table(spark, folder, "pages").select(
        F.col("page_id").alias("row_id"),
        F.regexp_replace("html", markup, " ").alias("text"),
        F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([A-Za-z]+)", 1).alias("declared"),
        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
        host.alias("host"),
    )
    return identify_languages(pages, model).withColumnRenamed("row_id", "page_id")
