"""Alignment of the tokens that two tokenizers cut the same texts into.

Both tokenizers read a text with a space before it: a byte-level BPE (A) and a
SentencePiece model (B), which adds that space itself.  Where an A and a B
token end at the same byte, the text can be cut; the tokens between two cuts
form a group, and the two that end together are *linked*.

Groups are found by pointer jumping.  Every token points to the token that
overlaps it and reaches farthest right, and successors are doubled until each
token knows the last one of its group.  The work is done once for each
distinct word, for all new words of a chunk of texts at once: neither
tokenizer joins characters across a space that follows a visible character.

How often two ids are linked is counted over the whole corpus.  Of two linked
tokens the shorter is a suffix of the longer, so the possible pairs follow
from the vocabularies (under a million for the usual sizes).  They are
numbered beforehand, and the counts are small enough to broadcast.

A text that is null or empty, or that a tokenizer changes (so that its tokens
do not spell the text), has no tokens: its numbers are zero and its digest is
an empty string.  Every row is aligned on its own, repeated ids included.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelmatch.llm.bpe import joined_bytes
from reelmatch.llm.pieces import WHITE_SPACE, ragged, text_chunks
from reelmatch.llm.tables import read_corpus_table, ship_package
from reelmatch.llm.token_records import BYTE_CHARACTERS, word_encoder
from reelmatch.session import fresh_path

SPACE = "▁"  # how SentencePiece writes a space
WORD_START = re.compile(f"(?<=[^{WHITE_SPACE}]) (?=.)", re.DOTALL)
# Texts in which some space does not start a word.
IRREGULAR = f"^ |[{WHITE_SPACE}] | $"
WORDS_KEPT = 400_000
LINKS_AT_ONCE = 1 << 22


def byte_level_vocabulary(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level BPE tokenizer."""
    characters = {byte: chr(byte) for byte in range(256)} | {b: chr(c) for b, c in BYTE_CHARACTERS.items()}
    byte_of = {character: byte for byte, character in characters.items()}
    words = sorted(tokenizer.get_vocab().items(), key=lambda item: item[1])
    return [bytes(byte_of[c] for c in word) if set(word) <= byte_of.keys() else b"" for word, _ in words]


def piece_vocabulary(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a SentencePiece model; control ids have none."""
    found = []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            found.append(bytes([int(piece[1:-1], 16)]))
        else:
            found.append(b"" if model.is_control(i) else piece.replace(SPACE, " ").encode())
    return found


def suffix_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Sorted keys ``a_id * len(b) + b_id`` of all pairs where one token is a suffix of the other."""

    def within(longer: list[bytes], shorter: list[bytes]) -> Iterator[tuple[int, int]]:
        ids = defaultdict(list)
        for i, token in enumerate(shorter):
            ids[token].append(i)
        for i, token in enumerate(longer):
            for start in range(len(token)):
                for j in ids.get(token[start:], ()):
                    yield i, j

    keys = {i * len(b) + j for i, j in within(a, b)} | {i * len(b) + j for j, i in within(b, a)}
    return np.array(sorted(keys), np.int64)


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last B token of the group of each A token and of each B token.

    The tokens of either side cover the same bytes without gaps.
    """
    # The token of the other side that holds a token's last byte reaches farthest right.
    over_a = np.searchsorted(b_ends, a_ends)
    over_b = np.searchsorted(a_ends, b_ends)
    own = len(a_ends) + np.arange(len(b_ends))
    successor = np.concatenate([len(a_ends) + over_a, np.where(a_ends[over_b] > b_ends, over_b, own)])
    while True:
        further = successor[successor]
        if np.array_equal(further, successor):
            break
        successor = further
    last = successor - len(a_ends)
    return last[: len(a_ends)], last[len(a_ends) :]


def merged(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Neighbouring values of a large binary or string array put together, ``lengths`` at a time."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1)[np.r_[0, np.cumsum(lengths)]]
    return pa.Array.from_buffers(values.type, len(lengths), [None, pa.py_buffer(offsets), data])


def written_groups(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> pa.Array:
    """Every id in decimal, A before B in each group, with the mark that follows it.

    That is a comma within a side, ``|`` after the A side and ``;`` after the group.
    """
    group = np.concatenate([group_a, group_b])
    side = np.repeat([0, 1], [len(a), len(b)])
    order = np.lexsort((side, group))
    group, side = group[order], side[order]
    ends_side = np.r_[(group[1:] != group[:-1]) | (side[1:] != side[:-1]), np.ones(min(len(group), 1), bool)]
    marks = pa.array([",", "|", ";"], pa.large_string()).take(pa.array(np.where(ends_side, side + 1, 0)))
    ids = pa.array(np.concatenate([a, b])[order]).cast(pa.large_string())
    return pc.binary_join_element_wise(ids, marks, pa.scalar("", pa.large_string()))


def _lengths(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(map(len, lists), np.int64, len(lists))


class WordAligner:
    """Aligns words, each with a space before it, and keeps the result for those seen lately."""

    def __init__(self, definition: str, model: bytes, pairs: np.ndarray):
        tokenizer = Tokenizer.from_str(definition)
        self.encode_a = word_encoder(definition)
        self.model_b = SentencePieceProcessor(model_proto=model)
        self.bytes_a = pa.array(byte_level_vocabulary(tokenizer), pa.large_binary())
        self.bytes_b = pa.array(piece_vocabulary(self.model_b), pa.large_binary())
        self.pairs = pairs
        # Without such pieces, B never joins characters across the start of a word.
        pieces = map(self.model_b.id_to_piece, range(self.model_b.vocab_size()))
        self.can_cut = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        # Per word: A tokens, B tokens, groups, and whether both sides spell it.
        self.numbers = np.empty((0, 4), np.int64)
        self.link_starts = np.empty(0, np.int64)
        self.links = np.empty(0, np.uint32)
        self.groups = pa.array([], pa.large_string())

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """The number of words of each text, and the words in order, without the space before them."""
        if not self.can_cut:
            return np.ones(len(texts), np.int64), texts
        lists = pc.split_pattern(texts, " ")
        odd = pc.match_substring_regex(texts, IRREGULAR).to_numpy(zero_copy_only=False)
        if not odd.any():
            return pc.list_value_length(lists).to_numpy(zero_copy_only=False), lists.flatten()
        words = lists.to_pylist()
        for i in np.flatnonzero(odd).tolist():
            words[i] = WORD_START.split(texts[i].as_py())
        return _lengths(words), pa.array([word for each in words for word in each], texts.type)

    def look_up(self, words: pa.Array) -> np.ndarray:
        """The place of each word in the tables of this object."""
        if len(self.places) > WORDS_KEPT:
            self.clear()
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [word for word in distinct if word not in self.places]
        if new:
            self._learn(new)
        places = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))
        return places[coded.indices.to_numpy(zero_copy_only=False)]

    def _learn(self, words: list[str]) -> None:
        sides = self.encode_a([" " + word for word in words]), self.model_b.encode(words, num_threads=1)
        spelled = self._spelled(words, *sides)
        numbers = np.zeros((len(words), 4), np.int64)
        numbers[:, 3] = spelled
        counts = [np.where(spelled, _lengths(side), 0) for side in sides]
        a, b = (
            np.fromiter((i for ids, ok in zip(side, spelled, strict=True) if ok for i in ids), np.int64, count.sum())
            for side, count in zip(sides, counts, strict=True)
        )
        ends_a, ends_b = (
            np.cumsum(pc.binary_length(vocabulary.take(pa.array(ids))).to_numpy(zero_copy_only=False))
            for vocabulary, ids in ((self.bytes_a, a), (self.bytes_b, b))
        )
        group_a, group_b = last_of_group(ends_a, ends_b)
        last = np.unique(group_b)
        keys = a[np.searchsorted(ends_a, ends_b[last])] * len(self.bytes_b) + b[last]
        groups = np.bincount(np.repeat(np.arange(len(words)), counts[1])[last], minlength=len(words))
        numbers[:, :3] = np.stack([*counts, groups], axis=1)
        texts = merged(written_groups(a, b, group_a, group_b), counts[0] + counts[1])
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words)), strict=True))
        self.link_starts = np.r_[self.link_starts, len(self.links) + np.cumsum(groups) - groups]
        self.links = np.concatenate([self.links, np.searchsorted(self.pairs, keys).astype(np.uint32)])
        self.numbers = np.concatenate([self.numbers, numbers])
        self.groups = pa.concat_arrays([self.groups, texts])

    def _spelled(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> np.ndarray:
        """Whether the tokens of both sides spell each word and the space before it."""
        wanted = pa.array([b" " + word.encode() for word in words], pa.large_binary())
        right = np.ones(len(words), bool)
        for vocabulary, side in ((self.bytes_a, a), (self.bytes_b, b)):
            lengths = _lengths(side)
            ids = np.fromiter((i for each in side for i in each), np.int64, lengths.sum())
            found = merged(vocabulary.take(pa.array(ids)), lengths)
            right &= pc.equal(found, wanted).to_numpy(zero_copy_only=False)
        return right


@lru_cache(maxsize=1)
def _worker_aligner(shared) -> WordAligner:
    """One aligner per Python worker; the words it keeps outlive a task."""
    return WordAligner(*shared.value)


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``bounds``."""
    return np.diff(np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0)])[bounds], axis=0)


def _aligned_part(aligner: WordAligner, part: pa.RecordBatch) -> pa.RecordBatch:
    texts = pc.fill_null(part.column("text"), "")
    counts, words = aligner.cut(texts)
    places = aligner.look_up(words)
    bounds = np.r_[0, np.cumsum(counts)]
    numbers = aligner.numbers[places]
    sums = totals(numbers, bounds)
    empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    kept = (sums[:, 3] == counts) & ~empty
    sums[~kept] = 0
    links = aligner.links[ragged(aligner.link_starts[places], numbers[:, 2])]
    link_bounds = np.r_[0, np.cumsum(numbers[:, 2])][bounds].tolist()
    groups = aligner.groups.take(pa.array(places))
    offsets = np.frombuffer(groups.buffers()[1], np.int64, len(groups) + 1)[bounds].tolist()
    written = memoryview(groups.buffers()[2] or b"")
    digests, codes = [], []
    for row, ok in enumerate(kept.tolist()):
        digests.append(hashlib.sha256(written[offsets[row] : offsets[row + 1] - 1]).hexdigest() if ok else "")
        codes.append(links[link_bounds[row] : link_bounds[row + 1]].tobytes() if ok else b"")
    return pa.RecordBatch.from_arrays(
        [part.column("doc_id"), *(pa.array(sums[:, i]) for i in range(3)), pa.array(digests), pa.array(codes, pa.binary())],
        ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"],
    )


def link_counts(aligned: DataFrame, pairs: int) -> np.ndarray:
    """How often each numbered pair is linked in the column ``links``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(pairs, np.int64)
        for batch in batches:
            data, offsets = joined_bytes(batch.column(0))
            codes = np.frombuffer(data, np.uint32, offsets[-1] // 4)
            for start in range(0, len(codes), LINKS_AT_ONCE):
                counts += np.bincount(codes[start : start + LINKS_AT_ONCE], minlength=pairs)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["pair", "n"])

    found = aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").sum("n").toArrow()
    counts = np.zeros(pairs, np.int64)
    counts[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return counts


def align_tokens(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Align the tokens of every text, and count how usual its links are in all texts.

    ``definition`` is the JSON text of a byte-level BPE tokenizer (A) and
    ``model`` a serialized SentencePiece model (B).  One row per row of
    ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links
    whose pair is the most frequent one of its B id, ties included),
    count_sum (of the links' counts), groups_sha256 (of the ids, as
    ``a1,a2|b1;a3|b2,b3``) and links (the numbers of the linked pairs in
    :func:`suffix_pairs`, as unsigned 32-bit integers).
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary_b = piece_vocabulary(SentencePieceProcessor(model_proto=model))
    pairs = suffix_pairs(byte_level_vocabulary(Tokenizer.from_str(definition)), vocabulary_b)
    shared = spark.sparkContext.broadcast((definition, model, pairs))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(shared)
        for batch in batches:
            for part in text_chunks(batch, "text"):
                yield _aligned_part(aligner, part)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
    path = fresh_path(spark, "token_alignment")
    docs.select("doc_id", "text").mapInArrow(align, schema).write.parquet(path)
    aligned = spark.read.parquet(path)

    counts = link_counts(aligned, len(pairs))
    highest = np.zeros(len(vocabulary_b), np.int64)
    np.maximum.at(highest, pairs % len(vocabulary_b), counts)
    rated = spark.sparkContext.broadcast(np.stack([counts == highest[pairs % len(vocabulary_b)], counts], axis=1))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            sums = [rated.value[np.frombuffer(each.as_buffer(), np.uint32)].sum(axis=0) for each in links]
            best, total = np.array(sums, np.int64).reshape(-1, 2).T
            columns = [batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(best), pa.array(total), batch.column("groups_sha256"), links],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "links"],
            )

    return aligned.mapInArrow(
        rate,
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
        "groups_sha256 string, links binary",
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token groups of every document under two public tokenizers, and how usual its links are."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with open(os.path.join(tokenizers, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return align_tokens(read_corpus_table(spark, folder, "documents"), definition, model).drop("links")
