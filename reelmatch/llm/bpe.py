"""Byte-level BPE encoding and decoding by replaying merges over a corpus.

The words of many texts are laid out in one array of token ids.  An inverted
index lists, for each merged token, the positions where its two parts stand
side by side.  Merges are then applied in rank order to all words at once;
each one touches only its own positions and the neighbours they gain.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from reelmatch.llm.pieces import PieceEncoder, text_chunks
from reelmatch.llm.tables import read_corpus_table, ship_package

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
EDGE = -1  # between words
GONE = -2  # merged into the token before


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file, by default the one in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes and decodes with the byte-level BPE vocabulary ``ranks``."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.split = regex.compile(split)
        self.vocabulary = pa.array(
            [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])], pa.binary()
        )
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int64)
        # Any two tokens whose bytes together form a token can merge into it.
        self.merged = {
            (ranks[token[:cut]], ranks[token[cut:]]): rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        # The rank that two neighbouring bytes merge into, or EDGE.
        self.byte_pairs = np.full((256, 256), EDGE, np.int64)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.byte_pairs[token[0], token[1]] = rank

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text, special tokens not recognised."""
        found = [self.split.findall(text) for text in texts]
        words = list({word for each in found for word in each})
        ids = dict(zip(words, self.replay([word.encode() for word in words]), strict=True))
        return [[i for word in each for i in ids[word]] for each in found]

    def replay(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each (non-empty) word, merges applied to all words in rank order."""
        if not words:
            return []
        joined = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        start_ids = self.byte_ids[joined]
        start_ids[ends] = EDGE
        tokens = start_ids.tolist()
        after = list(range(1, len(tokens) + 1))
        before = list(range(-1, len(tokens) - 1))
        merged = self.merged
        index = self.index_bytes(joined, ends)
        queue = list(index)
        heapq.heapify(queue)
        out_of_order = []
        while queue:
            rank = heapq.heappop(queue)
            for left in sorted(index.pop(rank, ())):
                right = after[left]
                if tokens[left] < 0 or merged.get((tokens[left], tokens[right])) != rank:
                    continue
                tokens[left], tokens[right] = rank, GONE
                after[left] = following = after[right]
                before[following] = left
                for first, second in ((before[left], left), (left, following)):
                    if tokens[first] < 0 or tokens[second] < 0:
                        continue
                    new = merged.get((tokens[first], tokens[second]))
                    if new is not None:
                        if new not in index:
                            heapq.heappush(queue, new)
                        index[new].append(first)
                        if new <= rank:
                            out_of_order.append(first)
        left_over = np.array(tokens)
        bounds = np.cumsum(left_over >= 0)[ends].tolist()
        left_over = left_over[left_over >= 0].tolist()
        result = [left_over[start:end] for start, end in zip([0, *bounds], bounds, strict=False)]
        # A merge may open one of lower rank in its word; those words are encoded on their own.
        for word in set(np.searchsorted(ends, out_of_order).tolist()):
            result[word] = self.encode_alone(words[word])
        return result

    def index_bytes(self, joined: np.ndarray, ends: np.ndarray) -> dict[int, list[int]]:
        """Positions of neighbouring bytes that can merge, by the rank they merge into."""
        ranks = self.byte_pairs[joined[:-1], joined[1:]]
        ranks[ends[:-1]] = EDGE
        ranks[ends - 1] = EDGE
        positions = np.flatnonzero(ranks != EDGE)
        positions = positions[np.argsort(ranks[positions], kind="stable")]
        found, starts = np.unique(ranks[positions], return_index=True)
        parts = np.split(positions, starts[1:])
        return defaultdict(list, {rank: part.tolist() for rank, part in zip(found.tolist(), parts, strict=False)})

    def encode_alone(self, word: bytes) -> list[int]:
        """Token ids of one word: its lowest-ranked pair is merged until none is left."""
        tokens = [self.ranks[word[i : i + 1]] for i in range(len(word))]
        while True:
            pairs = [self.merged.get(pair, len(self.ranks)) for pair in zip(tokens, tokens[1:], strict=False)]
            lowest = min(pairs, default=len(self.ranks))
            if lowest == len(self.ranks):
                return tokens
            at = pairs.index(lowest)
            tokens[at : at + 2] = [lowest]

    def decode(self, ids: np.ndarray) -> pa.Array:
        """The bytes of each id; their data lies in one buffer in order."""
        return self.vocabulary.take(pa.array(ids))


def joined_bytes(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The data of a binary array that starts at offset 0, and the offsets of its values."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1) if offsets else np.zeros(1, np.int32)
    return memoryview(data or b""), offsets


@lru_cache(maxsize=1)
def _worker_encoder(ranks) -> tuple[MergeReplay, PieceEncoder, pa.Array]:
    """One encoder per Python worker and vocabulary; the cache of pieces outlives a task."""
    replay = MergeReplay(ranks.value)
    decimals = pa.array([b" %d" % i for i in range(len(replay.vocabulary))], pa.binary())
    return replay, PieceEncoder(replay.encode_texts), decimals


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every text and decode it again.

    One row per row of ``docs``: doc_id, n_tokens, ids (array of int),
    ids_sha256 (of the decimal ids joined by spaces) and decoded_sha256 (of
    the decoded bytes), both lowercase hex.  A null or empty text has no ids.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay, encoder, decimals = _worker_encoder(shared)
        for batch in batches:
            for part in text_chunks(batch, "text"):
                ids, bounds = encoder.encode(part.column("text"))
                numbers, number_at = joined_bytes(decimals.take(pa.array(ids)))
                decoded, byte_at = joined_bytes(replay.decode(ids))
                hashes = [[], []]
                for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    written = numbers[number_at[start] + (end > start) : number_at[end]]
                    hashes[0].append(hashlib.sha256(written).hexdigest())
                    hashes[1].append(hashlib.sha256(decoded[byte_at[start] : byte_at[end]]).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                        *map(pa.array, hashes),
                    ],
                    ["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids array<int>, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    docs = read_corpus_table(spark, folder, "documents")
    return encode_documents(docs, read_ranks()).drop("ids")
