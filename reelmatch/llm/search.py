"""Ranked lexical search over documents in an index stratified by length.

A document's length acts on its scores only through its normaliser ``m``, a
whole number that grows with the length.  Documents of equal ``m`` form a
*stratum*, in which a term's impact on the score depends on nothing but its
frequency ``tf``.

The index has one segment for about ``SEGMENT_BYTES`` of text, built where the
text is read.  Within a segment, documents are numbered by stratum, and a
term's postings are ordered by stratum and then ``tf``.  So the last posting of
each stratum bounds what the term can add to any score there, and an impact is
worked out once for each run of equal ``tf``.

A search looks at the strata of a segment in the order of these bounds and
stops when no document of the next one could be among the best.  Each task
keeps its best documents from one segment to the next, so later segments are
mostly skipped.  Scores are sums of whole numbers and thus exact.

Queries are searched in blocks of about ``TERMS_AT_ONCE`` terms over the same
index, so neither all queries nor the corpus have to fit in one place.  Rows that share
a query id count as one query.  A null text has no terms; documents and
queries without terms are found by nothing and find nothing.  Every document
row is ranked on its own, and a null doc_id comes last among equal scores.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmatch.llm.pieces import ragged, text_chunks
from reelmatch.llm.tables import checkpointed, read_corpus_table, ship_package
from reelmatch.operators.ordering import with_row_index
from reelmatch.session import fresh_path

BEST = 10
SEGMENT_BYTES = 16 << 20
TERMS_AT_ONCE = 500_000
# Strata looked at first in a segment; each further step takes twice as many.
FIRST_STRATA = 16
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# What TERM does, on bytes: others become spaces, and A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
NO_ID = np.iinfo(np.int64).max
RESULT_SCHEMA = "query long, doc_id long, score long"
INDEX_SCHEMA = "segment long, term string, documents long, places binary, tfs binary, ids binary, norms binary"


def plain_terms(texts: pa.Array) -> pa.Array:
    """``texts`` as binary with terms in lower case and a space for every other byte."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    own = bytes(memoryview(data)[offsets[0] : offsets[-1]]) if data else b""
    buffers = [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(own.translate(TERM_BYTES))]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)


def term_numbers(plain: pa.Array) -> np.ndarray:
    """How many terms each of the ``plain`` texts has."""
    _, offsets, data = plain.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(plain) + 1)
    inside = np.frombuffer(data, np.uint8) != 32
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    starts[first] = inside[first]
    return np.diff(np.searchsorted(np.flatnonzero(starts), offsets))


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """The number of documents with a term, and the number of all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, terms = 0, 0
        for batch in batches:
            for part in text_chunks(batch, "text"):
                found = term_numbers(plain_terms(part.column("text")))
                documents += np.count_nonzero(found)
                terms += found.sum()
        yield pa.RecordBatch.from_arrays([pa.array([documents]), pa.array([terms])], ["documents", "terms"])

    found = docs.select("text").mapInArrow(count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms"))
    documents, terms = found.first()
    return documents or 0, terms or 0


def segment_rows(number: int, part: pa.RecordBatch, documents: int, terms: int) -> pa.RecordBatch:
    """One row with the documents of a segment, ordered by stratum, and one for each of its terms."""
    plain = plain_terms(part.column("text"))
    lengths = term_numbers(plain)
    norms = 10 + 90 * documents * lengths // max(terms, 1)
    order = np.argsort(norms, kind="stable")
    norms = norms[order]
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    found = pc.split_pattern(plain, b" ").flatten()
    coded = found.filter(pc.greater(pc.binary_length(found), 0)).dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    postings, tfs = np.unique(codes * len(order) + np.repeat(place, lengths), return_counts=True)
    codes, places = np.divmod(postings, len(order))
    order_by_tf = np.lexsort((tfs, norms[places], codes))
    places, tfs = places[order_by_tf].astype("<u4"), tfs[order_by_tf].astype("<u4")
    sizes = np.bincount(codes, minlength=len(coded.dictionary))
    ends = pa.py_buffer(np.r_[0, 4 * np.cumsum(sizes)].astype(np.int64))
    ids = pc.fill_null(part.column("doc_id").cast(pa.int64()), NO_ID).to_numpy(zero_copy_only=False)[order]
    n = len(sizes)
    columns = {
        "segment": pa.array(np.full(n + 1, number)),
        "term": pa.concat_arrays([pa.nulls(1, pa.large_string()), coded.dictionary.cast(pa.large_string())]),
        "documents": pa.array(np.r_[len(order), sizes]),
    }
    for name, values in (("places", places), ("tfs", tfs)):
        cut = pa.Array.from_buffers(pa.large_binary(), n, [None, ends, pa.py_buffer(values)])
        columns[name] = pa.concat_arrays([pa.nulls(1, pa.large_binary()), cut])
    for name, values in (("ids", ids), ("norms", norms.astype(np.int64))):
        columns[name] = pa.concat_arrays([pa.array([values.tobytes()], pa.large_binary()), pa.nulls(n, pa.large_binary())])
    types = {"term": pa.string()} | dict.fromkeys(("places", "tfs", "ids", "norms"), pa.binary())
    return pa.RecordBatch.from_pydict({name: c.cast(types.get(name, c.type)) for name, c in columns.items()})


def build_index(docs: DataFrame, documents: int, terms: int) -> DataFrame:
    """Index every row of ``docs``, given its :func:`corpus_size`, and store the index as a table.

    A row with a term has the number of documents in the segment that hold it,
    and their places and term frequencies (unsigned 32-bit integers).  A row
    without one has the ids and normalisers of the segment's documents by
    place (64-bit integers).
    """
    ship_package(docs.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_chunks(batch, "text", SEGMENT_BYTES):
                rows = segment_rows(number, part, documents, terms)
                yield from (rows.slice(start, 10_000) for start in range(0, len(rows), 10_000))
                number += 1

    path = fresh_path(docs.sparkSession, "search_index")
    docs.select("doc_id", "text").mapInArrow(build, INDEX_SCHEMA).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Segment:
    """The postings of a segment for some terms, by *cell*: one term in one stratum."""

    def __init__(self, header: dict, rows: list[dict]):
        rows.sort(key=lambda row: row["number"])
        self.ids = np.frombuffer(header["ids"], np.int64)
        self.strata, stratum = np.unique(np.frombuffer(header["norms"], np.int64), return_inverse=True)
        self.places, tfs = (
            np.frombuffer(b"".join(row[name] for row in rows), np.uint32).astype(np.int64) for name in ("places", "tfs")
        )
        terms = np.repeat([row["number"] for row in rows], [row["documents"] for row in rows])
        strata = stratum[self.places]
        new_cell = np.r_[True, (np.diff(terms) != 0) | (np.diff(strata) != 0)]
        runs = np.flatnonzero(new_cell | np.r_[True, np.diff(tfs) != 0])
        tf, m = tfs[runs], self.strata[strata[runs]]
        self.impacts = np.repeat(1_000_000_000 * tf // (1_000 * tf + 8 * m), np.diff(np.r_[runs, len(tfs)]))
        self.cells = np.flatnonzero(new_cell)
        self.sizes = np.diff(np.r_[self.cells, len(tfs)])
        self.cell_strata = strata[self.cells]
        self.cell_terms = terms[self.cells]
        # tf rises within a cell, so its last posting has the greatest impact.
        self.bounds = self.impacts[self.cells + self.sizes - 1]
        self.scores = np.zeros(len(self.ids), np.int64)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: np.ndarray) -> np.ndarray:
        """``best`` (scores and ids, best first) after looking at this segment too."""
        first = np.searchsorted(self.cell_terms, terms)
        counts = np.searchsorted(self.cell_terms, terms, side="right") - first
        cells, weights = ragged(first, counts), np.repeat(weights, counts)
        strata = self.cell_strata[cells]
        bounds = np.zeros(len(self.strata), np.int64)
        np.add.at(bounds, strata, weights * self.bounds[cells])
        order = np.argsort(-bounds, kind="stable")
        start, step = 0, FIRST_STRATA
        while start < len(order):
            least = best[0, -1] if best.shape[1] == BEST else 1
            visited = np.zeros(len(bounds), bool)
            visited[order[start : start + step]] = True
            visited &= bounds >= least
            if not visited.any():
                break
            chosen = visited[strata]
            sizes = self.sizes[cells[chosen]]
            postings = ragged(self.cells[cells[chosen]], sizes)
            places = self.places[postings]
            np.add.at(self.scores, places, np.repeat(weights[chosen], sizes) * self.impacts[postings])
            places = places[self.scores[places] >= least]
            places = np.unique(places)
            found = np.stack([self.scores[places], self.ids[places]])
            self.scores[self.places[postings]] = 0
            best = np.concatenate([best, found], axis=1)
            best = best[:, np.lexsort((best[1], -best[0]))[:BEST]]
            start, step = start + step, 2 * step
        return best


def search_index(index: DataFrame, queries: list[tuple[int, np.ndarray, np.ndarray]], terms: DataFrame) -> DataFrame:
    """The best documents of each query in every task: ``query``, ``doc_id`` and ``score``.

    A query has a key, the ascending numbers of its terms, and their weights.
    ``terms`` maps each ``term`` to its ``number``.
    """
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {key: np.empty((2, 0), np.int64) for key, *_ in shared.value}

        def finish(header: dict, rows: list[dict]) -> None:
            if rows:
                segment = Segment(header, rows)
                for key, numbers, weights in shared.value:
                    best[key] = segment.search(numbers, weights, best[key])

        header, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["number"] is None:
                    finish(header, rows)
                    header, rows = row, []
                else:
                    rows.append(row)
        finish(header, rows)
        found = np.concatenate([np.empty((2, 0), np.int64), *best.values()], axis=1)
        ids = pa.array(found[1], mask=found[1] == NO_ID)
        keys = np.repeat(np.fromiter(best, np.int64, len(best)), [each.shape[1] for each in best.values()])
        yield pa.RecordBatch.from_arrays([pa.array(keys), ids, pa.array(found[0])], ["query", "doc_id", "score"])

    # Documents of a segment come first, then its terms.
    columns = ["segment", "number", "documents", "places", "tfs", "ids", "norms"]
    hits = index.join(F.broadcast(terms), "term", "left").where("term is null or number is not null").select(*columns)
    ordered = hits.repartition("segment").sortWithinPartitions("segment", F.asc_nulls_first("number"))
    return ordered.mapInArrow(search, RESULT_SCHEMA)


def _search_together(index: DataFrame, rows: list, documents: int) -> DataFrame:
    """Results of :func:`search_index` for queries given as rows of ``query`` and ``terms``."""
    vocabulary = sorted({term for row in rows for term in row.terms})
    terms = index.sparkSession.createDataFrame(list(zip(vocabulary, range(len(vocabulary)))), "term string, number long")
    held = index.join(F.broadcast(terms), "term").groupBy("number").agg(F.sum("documents").alias("df")).collect()
    weights = {number: int(1_000 * math.log((2 * documents + 2) / (2 * df + 1))) for number, df in held}
    place = dict(zip(vocabulary, range(len(vocabulary))))
    queries = []
    for row in rows:
        numbers = sorted(place[term] for term in row.terms if place[term] in weights)
        queries.append((row.query, np.array(numbers, np.int64), np.array([weights[n] for n in numbers], np.int64)))
    return search_index(index, queries, terms)


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The BEST documents of ``docs`` for each item (item_id, text): item_id, rank, doc_id and score."""
    spark = docs.sparkSession
    documents, terms = corpus_size(docs)
    index = build_index(docs, documents, terms)
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    wanted = items.select("item_id", F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term"))
    numbered = with_row_index(wanted.distinct(), [F.asc_nulls_first("item_id"), "term"], "number")
    queries = checkpointed(
        numbered.groupBy("item_id").agg(F.min("number").alias("query"), F.collect_list("term").alias("terms"))
    )
    # Queries that start within the same TERMS_AT_ONCE terms are searched together.
    block = F.floor(F.col("query") / TERMS_AT_ONCE)
    found = spark.createDataFrame([], RESULT_SCHEMA)
    for (number,) in queries.select(block).distinct().collect():
        results = _search_together(index, queries.where(block == number).collect(), documents)
        found = found.unionByName(checkpointed(results))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    return best.join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return rank_documents(*(read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")))
