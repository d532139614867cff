"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has one bit per bit of XXH64 (seed 42): it is set when over
half of the text's word shingles have it set.  Fingerprints are linked when
they differ in at most ``MAX_BITS`` bits.

The 64 bits are cut into six blocks.  Two fingerprints that differ in three
bits or fewer agree on at least three whole blocks, so each distinct
fingerprint is sent to one bucket for each of the 20 choices of three blocks,
and only fingerprints that share a bucket are compared.  A bucket emits
enough verified links to connect its members, never all pairs.

A null or empty text has no shingles and the fingerprint zero, which is
linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from reelmatch.llm.components import connected_components
from reelmatch.llm.tables import checkpointed, read_corpus_table, ship_package, without_ids

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Buckets with more members are split again on finer blocks.
LARGE_BUCKET = 2_048
HASHES_AT_ONCE = 1 << 16


def block_masks(blocks: int, max_bits: int = MAX_BITS) -> list[int]:
    """Masks that keep all but ``max_bits`` of ``blocks`` nearly equal blocks of 64 bits."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    return [sum(kept) for kept in combinations(parts, blocks - max_bits)]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a text.

    Words are separated by ASCII white space and A-Z are lower-cased, which is
    what ``split`` and ``lower`` do on bytes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    count = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > count))


@pandas_udf(LongType())
def fingerprint_column(texts: pd.Series) -> pd.Series:
    found = np.fromiter((fingerprint(text) for text in texts), np.uint64, len(texts))
    return pd.Series(found.view(np.int64))


def bucket_links(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of at most MAX_BITS bits that connect all linked ``members`` (distinct uint64)."""
    forest = _forest if len(members) <= LARGE_BUCKET else _large_forest
    left, right = forest(members)
    return members[left], members[right]


def _forest(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked members, one link for each member but the first of a component."""
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    rest = np.arange(len(members))
    while len(rest) > 1:
        stack, rest = [rest[0]], rest[1:]
        while stack and len(rest):
            seed = stack.pop()
            near = np.bitwise_count(members[rest] ^ members[seed]) <= MAX_BITS
            if near.any():
                left.append(np.full(np.count_nonzero(near), seed))
                right.append(rest[near])
                stack.extend(rest[near])
                rest = rest[~near]
    return np.concatenate(left), np.concatenate(right)


def _large_forest(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As _forest, for any number of members, by finer blocks.

    Members that agree on 13 of 16 blocks of four bits differ in the other 12
    bits only, so there are at most 4,096 of them and no comparison grows
    with the square of the bucket.
    """
    root = np.arange(len(members))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for mask in block_masks(16):
        while (root[root] != root).any():
            root = root[root]
        keys = members & np.uint64(mask)
        order = np.argsort(keys, kind="stable")
        cuts = np.flatnonzero(np.diff(keys[order])) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(members)]
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
            group = order[start:end]
            if (root[group] == root[group[0]]).all():
                continue
            for i, j in zip(*_forest(members[group]), strict=True):
                high, low = find(group[i]), find(group[j])
                root[max(high, low)] = min(high, low)
    while (root[root] != root).any():
        root = root[root]
    linked = np.flatnonzero(root != np.arange(len(members)))
    return root[linked], linked


def _links_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each bucket; rows arrive sorted by bucket."""
    empty = np.empty(0, np.int64)
    choice, key, mark = empty, empty, empty

    def links(choice, key, mark) -> pa.RecordBatch:
        cuts = np.flatnonzero((np.diff(key) != 0) | (np.diff(choice) != 0)) + 1
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(key)]
        marks = mark.view(np.uint64)
        pairs = starts[ends - starts == 2]
        pairs = pairs[np.bitwise_count(marks[pairs] ^ marks[pairs + 1]) <= MAX_BITS]
        a, b = [marks[pairs]], [marks[pairs + 1]]
        for start, end in zip(starts[ends - starts > 2], ends[ends - starts > 2], strict=True):
            left, right = bucket_links(marks[start:end])
            a.append(left)
            b.append(right)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(side).view(np.int64)) for side in (a, b)], ["a", "b"]
        )

    for batch in batches:
        choice, key, mark = (
            np.concatenate([held, batch.column(i).to_numpy(zero_copy_only=False)])
            for i, held in enumerate((choice, key, mark))
        )
        if not len(key):
            continue
        # The last bucket may go on in the next batch.
        last = np.flatnonzero((key != key[-1]) | (choice != choice[-1]))
        done = last[-1] + 1 if len(last) else 0
        if done:
            yield links(choice[:done], key[:done], mark[:done])
            choice, key, mark = choice[done:], key[done:], mark[done:]
    if len(key):
        yield links(choice, key, mark)


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all close fingerprints of the distinct column ``mark``."""
    keys = F.array(*[F.col("mark").bitwiseAND(F.lit(_signed(m))) for m in block_masks(6)])
    return (
        fingerprints.select("mark", F.posexplode(keys).alias("choice", "key"))
        .select(F.col("choice").cast("long"), "key", "mark")
        .repartition("choice", "key")
        .sortWithinPartitions("choice", "key")
        .mapInArrow(_links_of_batches, "a long, b long")
    )


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def hex_fingerprint(mark: Column) -> Column:
    return F.lpad(F.lower(F.hex(mark)), 16, "0")


def label_near_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint, and component_id.

    component_id is the smallest doc_id reachable over links, the row's own
    included; it is null where no row of the component has an id.
    """
    ship_package(docs.sparkSession)
    rows = checkpointed(docs.select("doc_id", fingerprint_column("text").alias("mark")))
    marks = checkpointed(rows.groupBy("mark").agg(F.min("doc_id").alias("low_id")))
    roots = connected_components(fingerprint_links(marks.select("mark")))
    rooted = marks.join(roots, F.col("mark") == F.col("node"), "left").select(
        "mark", "low_id", F.coalesce("root", "mark").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("low_id").alias("component_id"))
    components = rooted.join(lowest, "root").select("mark", "component_id")
    return rows.join(components, "mark").select(
        "doc_id", hex_fingerprint(F.col("mark")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document per component, the one with the smallest doc_id.

    Rows that share a doc_id count as one document and stay if any of them is
    the one kept; rows without an id stay.
    """
    labels = label_near_copies(docs).where("doc_id is not null")
    kept = F.max(F.col("doc_id") == F.col("component_id"))
    dropped = labels.groupBy("doc_id").agg(kept.alias("kept")).where("not kept")
    return without_ids(docs, dropped, "near_copies")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return label_near_copies(read_corpus_table(spark, folder, "documents"))
