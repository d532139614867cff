"""Benchmark items that occur in documents, allowing for edits.

An item is found where some stretch of a document is within
``MAX_EDIT_SHARE`` of the item's length in edits.  Texts are compared as
UTF-8 bytes with A-Z lower-cased.

1. An item is cut into ``UNCHANGED`` pieces more than the edits allowed.  Any
   match holds that many of them unchanged and nearly in place, so windows of
   the item's size are taken only there.  The pieces of all items are found in
   one pass over a document.
2. CGK embedding: a random walk reads a window, staying on or leaving each
   byte by a shared coin for that step and byte.  Strings at a small edit
   distance give outputs at a small Hamming distance.  Windows whose output
   agrees with the item's on all sampled positions of any table are kept; the
   number of tables follows from ``RECALL``.  Over long strings the walks drift
   apart, so an item is compared in sections of ``SECTION_BYTES`` at most, each
   placed by an unchanged piece in it.  In any match, some section has fewer
   edits than pieces, which is at most the share allowed for the item.
3. The exact edit distance decides.

Items are compared in blocks of ``BLOCK_ITEMS``, each against all documents.
Null and empty items and texts match nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from reelmatch.llm.tables import read_corpus_table, ship_package, without_ids

MAX_EDIT_SHARE = 0.1
BLOCK_ITEMS = 10_000
UNCHANGED = 3
RECALL = 0.99
SECTION_BYTES = 250
# Share of embedded positions at which sections at the largest distance still agree.
LEAST_AGREEMENT = 0.4
SAMPLED = 5
WALKS = 4
SEED = 7
WINDOWS_AT_ONCE = 4_096


def comparable(text: str | None) -> bytes:
    return (text or "").encode().lower()


def edits_within(item: bytes, text: bytes) -> int:
    """The smallest edit distance between ``item`` and any stretch of ``text`` (bit-parallel)."""
    places: dict[int, int] = defaultdict(int)
    for i, byte in enumerate(item):
        places[byte] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, now = full, 0, len(item)
    best = now
    for byte in text:
        match = places.get(byte, 0)
        same = (((match & more) + more) ^ more) | match | less
        up, down = less | ~(same | more) & full, more & same
        now += bool(up & top) - bool(down & top)
        best = min(best, now)
        up, down = (up << 1) & full, (down << 1) & full
        more, less = down | ~(same | up) & full, up & same
    return best


class ItemFinder:
    """Finds the items (id, comparable text) of one block in documents."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.items = items
        self.pieces = ahocorasick.Automaton()
        self.sections: list[tuple[int, int]] = []  # start in the item, length
        places = defaultdict(list)
        embedded = []
        for number, (_, item) in enumerate(items):
            count = self.allowed(item) + self.unchanged(item)
            cuts = [len(item) * i // count for i in range(count + 1)]
            sections = math.ceil(len(item) / SECTION_BYTES)
            firsts = [count * i // sections for i in range(sections + 1)]
            for first, last in zip(firsts, firsts[1:], strict=False):
                for start, end in zip(cuts[first:last], cuts[first + 1 : last + 1], strict=True):
                    places[item[start:end].decode("latin-1")].append((number, end, len(self.sections)))
                self.sections.append((cuts[first], cuts[last] - cuts[first]))
                embedded.append(item[cuts[first] : cuts[last]])
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

        tables = math.ceil(math.log(1 - RECALL) / math.log(1 - LEAST_AGREEMENT**SAMPLED) / WALKS)
        random = np.random.default_rng(SEED)
        longest = max(map(len, embedded))
        self.coins = random.integers(0, 2, (WALKS, 2 * longest, 257), dtype=np.int64)
        self.coins[:, :, 256] = 0  # the end is never left
        self.sampled = random.random((WALKS, tables, SAMPLED))
        lengths = np.array([len(section) for section in embedded])
        self.embedded = [self.embed(embedded, walk) for walk in range(WALKS)]
        # A walk over a string takes about two steps a byte.
        self.positions = [(s[None] * 2 * lengths[:, None, None]).astype(np.int64) for s in self.sampled]

    @staticmethod
    def allowed(item: bytes) -> int:
        return int(MAX_EDIT_SHARE * len(item))

    @classmethod
    def unchanged(cls, item: bytes) -> int:
        """Pieces that a match leaves as they are; an item too short for edits is one piece."""
        return UNCHANGED if cls.allowed(item) else 1

    def embed(self, windows: list[bytes], walk: int) -> np.ndarray:
        """The walk's output for each window, one column each; 256 stands for its end."""
        longest = max(map(len, windows))
        table = np.full((len(windows), longest + 1), 256, np.int64)
        for row, window in enumerate(windows):
            table[row, : len(window)] = np.frombuffer(window, np.uint8)
        table = table.ravel()
        at = np.arange(len(windows)) * (longest + 1)
        output = np.full((2 * longest + 1, len(windows)), 256, np.int16)
        for step, coins in enumerate(self.coins[walk, : 2 * longest]):
            byte = table.take(at)
            output[step] = byte
            at += coins.take(byte)
        return output

    def similar(self, windows: list[bytes], numbers: np.ndarray) -> np.ndarray:
        """Whether each window shares a table entry with the section of that number."""
        found = np.zeros(len(windows), bool)
        for walk in range(WALKS):
            left = np.flatnonzero(~found)
            if len(left):
                output = self.embed([windows[i] for i in left], walk)
                positions = self.positions[walk][numbers[left]]
                # The last row holds end marks, for windows shorter than their section.
                own = output[np.minimum(positions, len(output) - 1), np.arange(len(left))[:, None, None]]
                same = own == self.embedded[walk][positions, numbers[left][:, None, None]]
                found[left] = same.all(axis=2).any(axis=1)
        return found

    def windows(self, text: bytes) -> set[tuple[int, int, int]]:
        """(item number, start, section) of the windows that hold enough unchanged pieces."""
        starts = defaultdict(list)
        for last, found in self.pieces.iter(text.decode("latin-1")):
            for number, end, section in found:
                starts[number].append((last + 1 - end, section))
        windows = set()
        for number, found in starts.items():
            item = self.items[number][1]
            count = self.unchanged(item)
            # One start is enough where all pieces are in the same section.
            used = count if len(item) > SECTION_BYTES else 1
            found.sort()
            for i in range(len(found) - count + 1):
                # Edits before a piece move it, by no more than there are edits.
                if found[i + count - 1][0] - found[i][0] <= self.allowed(item):
                    windows.update((number, *place) for place in found[i : i + used])
        return windows

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(row, item id, edits) of every item within its allowed edits in a text."""
        waiting = []
        for row, text in enumerate(texts):
            exact = set()
            near = []
            for number, start, section in self.windows(text):
                item = self.items[number][1]
                if start >= 0 and text.startswith(item, start):
                    exact.add(number)
                else:
                    near.append((row, number, start, section))
            yield from ((row, self.items[number][0], 0) for number in exact)
            waiting += (window for window in near if window[1] not in exact)
            if len(waiting) >= WINDOWS_AT_ONCE or row == len(texts) - 1:
                yield from self._verified(texts, waiting)
                waiting = []

    def _verified(self, texts: list[bytes], waiting: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int]]:
        similar: dict[tuple[int, int], set[int]] = defaultdict(set)
        waiting.sort(key=lambda window: self.sections[window[3]][1])
        for first in range(0, len(waiting), WINDOWS_AT_ONCE):
            part = waiting[first : first + WINDOWS_AT_ONCE]
            windows = []
            for row, _, start, section in part:
                skipped, length = self.sections[section]
                windows.append(texts[row][max(0, start + skipped) : max(0, start + skipped + length)])
            for i in np.flatnonzero(self.similar(windows, np.array([section for *_, section in part]))):
                row, number, start, _ = part[i]
                similar[row, number].add(start)
        for (row, number), starts in similar.items():
            item_id, item = self.items[number]
            most = self.allowed(item)
            # Starts close to each other are compared as one stretch of text.
            stretches: list[list[int]] = []
            for start in sorted(starts):
                if stretches and start - stretches[-1][1] <= most:
                    stretches[-1][1] = start
                else:
                    stretches.append([start, start])
            edits = min(
                edits_within(item, texts[row][max(0, low - most) : high + len(item) + most]) for low, high in stretches
            )
            if edits <= most:
                yield row, item_id, edits


@lru_cache(maxsize=1)
def _worker_finder(shared) -> ItemFinder:
    return ItemFinder(shared.value)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row (doc_id, item_id, edits) for each document and item found in it."""
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"doc_id {kind}, item_id long, edits int")

    def search(shared) -> DataFrame:
        def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = _worker_finder(shared)
            for frame in frames:
                found = list(finder.find([comparable(text) for text in frame["text"]]))
                rows = [row for row, _, _ in found]
                yield pd.DataFrame(
                    {
                        "doc_id": frame["doc_id"].iloc[rows].to_numpy(),
                        "item_id": [item for _, item, _ in found],
                        "edits": [edits for _, _, edits in found],
                    }
                )

        return docs.select("doc_id", "text").mapInPandas(scan, result.schema)

    block = []
    for item in benchmark.where("length(text) > 0").select("item_id", "text").toLocalIterator():
        block.append((item.item_id, comparable(item.text)))
        if len(block) == BLOCK_ITEMS:
            result = result.unionByName(search(spark.sparkContext.broadcast(block)))
            block = []
    if block:
        result = result.unionByName(search(spark.sparkContext.broadcast(block)))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    found = find_benchmark_items(docs.where("doc_id is not null"), benchmark)
    return without_ids(docs, found, "contaminated")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_benchmark_items(
        read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark")
    )
