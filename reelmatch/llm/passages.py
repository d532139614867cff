"""Removal of passages that an earlier document already has.

A window is ``WINDOW_WORDS`` consecutive words.  A word goes if a window that
covers it also occurs in a document with a smaller doc_id.

The work is done by suffix automata over reference passages, through which
documents are streamed in ascending doc_id order.  For every word of a
document an automaton gives the length of the longest passage ending there
that an earlier document has (the matching statistics); spans of
``WINDOW_WORDS`` or more are removed.

No automaton has to meet every document.  The anchor of a window is the run
of ``ANCHOR_WORDS`` words in it with the smallest hash, so equal windows have
equal anchors.  First, the anchors that two or more documents have are found.
Then the passages around these, and no others, are sent to the reference
shard of their anchor.  Words are compared as text; hashes only choose where.

Hot passages do not gather in one task.  Of the documents with the same
passage in a few megabytes of text, only the first one's goes to its shard;
the others are known to repeat it.  A common phrase between ever different
words makes many different passages with one anchor.  Such crowded anchors are
split: each of their windows goes to a shard by the hash of all its words, in a
second round of the same matching.  So equal windows still meet, and no
automaton grows with the number of documents.

A null or empty text has no words.  Rows without a doc_id neither lose words
nor make others lose any; rows with the same doc_id do not affect each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmatch.llm.pieces import ragged, text_chunks
from reelmatch.llm.tables import read_corpus_table, ship_package

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
# A task handles its anchor shards one after the other; one shard's anchors must
# fit in its memory, about 4 bytes for each word of the corpus divided by SHARDS.
SHARDS = 256
# An automaton that has more states is dropped when the next anchor begins.
STATES = 200_000
# An anchor with more different passages in BYTES_AT_ONCE of text is crowded,
# and so is one whose passages need more than STATES.
CROWD = 50
ROWS_AT_ONCE = 20_000
# Texts compared with each other before anything is shuffled.
BYTES_AT_ONCE = 8 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PASSAGES = "place long, doc_id long, starts array<int>, size int, passage string"


class SuffixAutomaton:
    """All runs of words in the passages added."""

    def __init__(self):
        self.following: list[dict[str, int]] = [{}]
        self.shorter = [-1]
        self.length = [0]

    def __len__(self) -> int:
        return len(self.length)

    def add(self, words: list[str]) -> None:
        state = 0
        for word in words:
            state = self._extend(state, word)

    def matches(self, words: list[str]) -> list[int]:
        """For each word, the length of the longest run ending there that an added passage has."""
        following, shorter, lengths = self.following, self.shorter, self.length
        state = length = 0
        found = []
        for word in words:
            while state and word not in following[state]:
                state = shorter[state]
                length = lengths[state]
            if word in following[state]:
                state = following[state][word]
                length += 1
            found.append(length)
        return found

    def _state(self, following: dict[str, int], shorter: int, length: int) -> int:
        self.following.append(following)
        self.shorter.append(shorter)
        self.length.append(length)
        return len(self.length) - 1

    def _extend(self, state: int, word: str) -> int:
        if word in self.following[state]:
            return self._exact(state, word)
        new = self._state({}, 0, self.length[state] + 1)
        while state >= 0 and word not in self.following[state]:
            self.following[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self._exact(state, word)
        return new

    def _exact(self, state: int, word: str) -> int:
        """The state for the longest run of ``state`` plus ``word``, split off if it is shared with longer runs."""
        target = self.following[state][word]
        length = self.length[state] + 1
        if self.length[target] == length:
            return target
        split = self._state(dict(self.following[target]), self.shorter[target], length)
        self.shorter[target] = split
        while state >= 0 and self.following[state].get(word) == target:
            self.following[state][word] = split
            state = self.shorter[state]
        return split


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in order, and the bounds of each text in them (one more than texts)."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(trimmed)
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    counts[pc.equal(trimmed, "").to_numpy(zero_copy_only=False)] = 0
    words = lists.flatten()
    return words.filter(pc.not_equal(words, "")), np.r_[0, np.cumsum(counts)]


def window_anchors(words: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``words`` a window of one text starts, and the hash of the window's anchor."""
    count = len(words) - WINDOW_WORDS + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    coded = words.dictionary_encode()
    distinct = [xxhash.xxh64_intdigest(word) for word in coded.dictionary.cast(pa.binary()).to_pylist()]
    hashes = np.array(distinct, np.uint64)[coded.indices.to_numpy(zero_copy_only=False)]
    runs = np.zeros(len(words) - ANCHOR_WORDS + 1, np.uint64)
    for place in range(ANCHOR_WORDS):
        runs = runs * MULTIPLIER + hashes[place : place + len(runs)]
    runs ^= runs >> np.uint64(32)
    runs *= MULTIPLIER
    runs ^= runs >> np.uint64(29)
    anchors = runs[:count].copy()
    for place in range(1, WINDOW_WORDS - ANCHOR_WORDS + 1):
        np.minimum(anchors, runs[place : place + count], out=anchors)
    ends = np.repeat(bounds[1:], np.diff(bounds))[:count]
    starts = np.flatnonzero(np.arange(count) + WINDOW_WORDS <= ends)
    # The smallest of several hashes is a small number; mixing spreads them evenly again.
    anchors = anchors[starts] * MULTIPLIER
    return starts, anchors ^ (anchors >> np.uint64(32))


def _group_starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in columns sorted together."""
    count = len(sorted_columns[0])
    new = np.zeros(count, bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers as all first bytes, then all second bytes, ...: small ones compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _shared(anchors: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For pairs sorted by anchor and id: is the anchor in several documents, and is this its first row?"""
    begins = _group_starts(anchors)
    sizes = np.diff(np.r_[begins, len(anchors)])
    first = np.zeros(len(anchors), bool)
    first[begins] = True
    return np.repeat(ids[begins] != ids[begins + sizes - 1], sizes), first


def _pack_anchors(batches: Iterator[pa.RecordBatch], shard_count: int) -> Iterator[pa.RecordBatch]:
    """The anchors of a few megabytes of text by shard, a fixed part of the hash space.

    Of an anchor in several of these documents only the first row goes to its
    shard.  All of its rows are marked as shared, and may go to any shard.
    """
    turn = TaskContext.get().partitionId()
    for batch in batches:
        for part in text_chunks(batch, "text", BYTES_AT_ONCE):
            words, bounds = split_words(part.column("text"))
            starts, anchors = window_anchors(words, bounds)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)[np.searchsorted(bounds, starts, side="right") - 1]
            order = np.lexsort((ids, anchors))
            order = order[_group_starts(anchors[order], ids[order])]
            anchors, ids = anchors[order], ids[order]
            shared, first = _shared(anchors, ids)
            shards = ((anchors >> np.uint64(32)) * np.uint64(shard_count) >> np.uint64(32)).astype(np.int32)
            turn += 1
            for chosen, mark in ((first, False), (shared, True)):
                cuts = np.r_[_group_starts(shards[chosen]), chosen.sum()]
                parts = [slice(*cut) for cut in zip(cuts[:-1], cuts[1:], strict=True)]
                places = (shards[chosen][cuts[:-1]] + turn * mark) % shard_count
                rows = [
                    pa.array(places.astype(np.int32)),
                    pa.array([mark] * len(parts), pa.bool_()),
                    pa.array([_planes(np.diff(anchors[chosen][cut], prepend=np.uint64(0))) for cut in parts], pa.binary()),
                    pa.array([_planes(ids[chosen][cut]) for cut in parts], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(rows, ["shard", "shared", "steps", "ids"])


def _shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each shard in turn, the anchors that several documents have, as rows (doc_id, anchors)."""

    def by_document(rows: list[tuple]) -> pa.RecordBatch:
        marks = np.concatenate([np.full(len(anchors), mark) for mark, anchors, _ in rows])
        anchors = np.concatenate([anchors for _, anchors, _ in rows])
        ids = np.concatenate([ids for _, _, ids in rows])
        order = np.lexsort((ids, anchors))
        order = order[marks[order] | _shared(anchors[order], ids[order])[0]]
        order = order[np.argsort(ids[order], kind="stable")]
        cuts = _group_starts(ids[order])
        offsets = pa.array(np.r_[cuts, len(order)], pa.int32())
        found = pa.ListArray.from_arrays(offsets, pa.array(anchors[order].view(np.int64)))
        return pa.RecordBatch.from_arrays([pa.array(ids[order][cuts]), found], ["doc_id", "anchors"])

    now, rows = None, []
    for batch in batches:
        for shard, mark, steps, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if shard != now and rows:
                yield by_document(rows)
                rows = []
            now = shard
            rows.append((mark, np.cumsum(_numbers(steps, np.uint64)), _numbers(ids, np.int64)))
    if rows:
        yield by_document(rows)


def _runs(
    words: pa.Array, starts: np.ndarray, anchors: np.ndarray, rows: np.ndarray, apart: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Runs of windows with the same anchor: first window, number of words and text; windows ``apart`` stay single."""
    begins = _group_starts(anchors, rows, starts - np.where(apart, 0, np.arange(len(starts))))
    sizes = np.diff(np.r_[begins, len(starts)]) + WINDOW_WORDS - 1
    lists = pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), words.take(pa.array(ragged(starts[begins], sizes)))
    )
    return begins, sizes, pc.binary_join(lists, " ").dictionary_encode()


def _crowded(anchors: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The anchors that have more than CROWD different passages."""
    found, counts = np.unique(anchors[np.unique(codes, return_index=True)[1]], return_counts=True)
    return found[counts > CROWD]


def window_place(window: str) -> int:
    """Where a window of a crowded anchor is matched."""
    return int(np.uint64(xxhash.xxh64_intdigest(window)).astype(np.int64))


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages around shared anchors: runs of windows with the same anchor.

    One row per passage and document, with all places where it starts there.
    ``passage`` is null where an earlier document of the same few megabytes has it.
    The windows of crowded anchors come one by one, marked ``apart``; a row
    without doc_id tells the anchor's task that it is crowded.
    """
    names = ["place", "doc_id", "starts", "size", "passage", "apart"]
    for batch in batches:
        for part in text_chunks(batch.filter(pc.is_valid(batch.column("anchors"))), "text", BYTES_AT_ONCE):
            words, bounds = split_words(part.column("text"))
            starts, anchors = window_anchors(words, bounds)
            edges = np.searchsorted(starts, bounds)
            chosen = np.zeros(len(starts), bool)
            for row, listed in enumerate(part.column("anchors")):
                own = slice(edges[row], edges[row + 1])
                chosen[own] = np.isin(anchors[own], listed.values.to_numpy().view(np.uint64))
            rows = np.searchsorted(bounds, starts, side="right") - 1
            starts, anchors, rows = starts[chosen], anchors[chosen], rows[chosen]
            if not len(starts):
                continue
            apart = np.zeros(len(starts), bool)
            begins, sizes, coded = _runs(words, starts, anchors, rows, apart)
            crowded = _crowded(anchors[begins], coded.indices.to_numpy(zero_copy_only=False))
            if len(crowded):
                apart = np.isin(anchors, crowded)
                begins, sizes, coded = _runs(words, starts, anchors, rows, apart)
            starts, anchors, rows, apart = starts[begins], anchors[begins], rows[begins], apart[begins]
            codes = coded.indices.to_numpy(zero_copy_only=False)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)[rows]
            order = np.lexsort((ids, codes))
            groups = _group_starts(codes[order], ids[order])
            head = order[groups]
            known = np.ones(len(groups), bool)
            known[_group_starts(codes[head])] = False
            passages = coded.dictionary.take(pa.array(codes[head], mask=known))
            places = np.where(known, ids[head], anchors[head].view(np.int64))
            alone = np.flatnonzero(apart[head] & ~known)
            places[alone] = [window_place(window) for window in passages.take(pa.array(alone)).to_pylist()]
            offsets = pa.array(np.r_[groups, len(order)], pa.int32())
            columns = [
                pa.array(places),
                pa.array(ids[head]),
                pa.ListArray.from_arrays(offsets, pa.array((starts - bounds[rows])[order], pa.int32())),
                pa.array(sizes[head], pa.int32()),
                passages,
                pa.array(apart[head]),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)
            if len(crowded):
                count = len(crowded)
                nothing = [pa.nulls(count, column.type) for column in columns[1:]]
                yield pa.RecordBatch.from_arrays([pa.array(crowded.view(np.int64)), *nothing], names)


def spans(matches: list[int]) -> list[tuple[int, int]]:
    """Maximal runs of words under matches of WINDOW_WORDS or more, as (begin, end)."""
    found = []
    for end, matched in enumerate(matches, 1):
        if matched >= WINDOW_WORDS:
            begin = end - matched
            while found and found[-1][1] >= begin:
                begin = min(begin, found.pop()[0])
            found.append((begin, end))
    return found


class _Crowd:
    """Sends on the windows of a crowded anchor, in ascending order of documents."""

    def __init__(self):
        self.first: dict[str, int] = {}

    def windows(self, doc_id: int, starts: list[int], passage: str) -> Iterator[tuple]:
        """A row for each window; of a window that an earlier document had lately, only that it is repeated."""
        words = passage.split(" ")
        for at in range(len(words) - WINDOW_WORDS + 1):
            window = " ".join(words[at : at + WINDOW_WORDS])
            if len(self.first) > STATES:
                self.first.clear()
            repeated = self.first.setdefault(window, doc_id) < doc_id
            place = doc_id if repeated else window_place(window)
            yield place, doc_id, [start + at for start in starts], WINDOW_WORDS, None if repeated else window


def _match(batches: Iterator[pa.RecordBatch], split: bool = False) -> Iterator[pa.RecordBatch]:
    """Stream passages, sorted by place and doc_id, through automata of the earlier ones.

    Repeated spans come out as rows without a passage.  Passages with different
    places have no window in common, so an automaton may hold many places.  A
    document's passages are added when the next document of the place comes;
    until then there is nothing to match.  Passages without a new window are
    not added.

    With ``split`` (the first round) the windows of crowded anchors come out as
    rows with a passage, to be matched in the second round.
    """
    automaton, crowd = SuffixAutomaton(), None
    now, last, own, added = None, None, [], False
    # What the automaton has of this place, and its size before that.
    held, before = [], 0
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            found = []
            for place, doc_id, starts, size, passage, *apart in zip(
                *(column.to_pylist() for column in batch.slice(first, ROWS_AT_ONCE).columns), strict=True
            ):
                if doc_id is not None and (passage is None or any(apart)):
                    found.append((place, doc_id, starts, size, passage))
                    continue
                if place != now:
                    if len(automaton) > STATES:
                        automaton = SuffixAutomaton()
                    now, last, own, added, crowd = place, None, [], False, None
                    held, before = [], len(automaton)
                if doc_id is None:
                    crowd = crowd or _Crowd()
                    continue
                if split and not crowd and len(automaton) - before > STATES:
                    automaton, crowd = SuffixAutomaton(), _Crowd()
                    for row in held:
                        found.extend(crowd.windows(*row))
                    held = []
                if crowd:
                    found.extend(crowd.windows(doc_id, starts, passage))
                    continue
                if doc_id != last:
                    for words in own:
                        automaton.add(words)
                    added, own = added or bool(own), []
                last = doc_id
                words = passage.split(" ")
                matches = automaton.matches(words) if added else [0] * size
                for begin, end in spans(matches):
                    found.append((doc_id, doc_id, [start + begin for start in starts], end - begin, None))
                if min(matches[WINDOW_WORDS - 1 :]) < WINDOW_WORDS:
                    own.append(words)
                    if split:
                        held.append((doc_id, starts, passage))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.string())
            columns = zip(*found, strict=True) if found else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                ["place", "doc_id", "starts", "size", "passage"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words in each text's repeated spans."""
    for batch in batches:
        for part in text_chunks(batch, "text", BYTES_AT_ONCE):
            words, bounds = split_words(part.column("text"))
            change = np.zeros(len(words) + 1, np.int64)
            for name, step in (("begins", 1), ("ends", -1)):
                lists = part.column(name)
                sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                np.add.at(change, lists.flatten().to_numpy() + np.repeat(bounds[:-1], sizes), step)
            kept = np.cumsum(change[:-1]) == 0
            kept_bounds = np.r_[0, np.cumsum(kept)][bounds]
            lists = pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), words.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(np.diff(bounds)),
                    pa.array(np.diff(bounds) - np.diff(kept_bounds)),
                    pc.binary_join(lists, " "),
                ],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )


def remove_repeated_passages(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (words joined by a space) for every row."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def with_lists(rows: DataFrame, *names: str) -> DataFrame:
        """``texts`` with the lists of all ``rows`` of the document; both calls share one shuffle of the texts."""
        lists = rows.groupBy(F.col("doc_id").alias("of_doc")).agg(
            *(F.flatten(F.collect_list(name)).alias(name) for name in names)
        )
        return texts.join(lists, F.col("doc_id") == F.col("of_doc"), "left").select("doc_id", "text", *names)

    anchors = (
        texts.where("doc_id is not null")
        .mapInArrow(partial(_pack_anchors, shard_count=shards), "shard int, shared boolean, steps binary, ids binary")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_shared_anchors, "doc_id long, anchors array<long>")
    )
    repeated = (
        with_lists(anchors, "anchors")
        .mapInArrow(_passages, f"{PASSAGES}, apart boolean")
        .repartition("place")
        .sortWithinPartitions("place", "doc_id")
        .mapInArrow(partial(_match, split=True), PASSAGES)
        .repartition("place")
        .sortWithinPartitions("place", "doc_id")
        .mapInArrow(_match, PASSAGES)
        .select("doc_id", F.col("starts").alias("begins"), F.expr("transform(starts, s -> s + size)").alias("ends"))
    )
    return with_lists(repeated, "begins", "ends").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what is left of every document."""
    kept = remove_repeated_passages(read_corpus_table(spark, folder, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")
