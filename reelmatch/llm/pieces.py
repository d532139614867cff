"""Tokenizing many texts at the cost of their distinct words.

Byte-level BPE tokenizers never join characters across the start of a run of
white space, so a text can be cut there and each piece encoded on its own.
:class:`PieceEncoder` does that cutting with Arrow, keeps the token ids of
the pieces it has seen, and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
PIECE = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
# Texts that splitting on single spaces and newlines would cut wrongly.
IRREGULAR = f"[{WHITE_SPACE}][{WHITE_SPACE}]|\x01"
# A piece starts with this mark if the space before it is not to be restored.
MARK = "\x01"

BYTES_AT_ONCE = 1 << 20
PIECES_KEPT = 500_000


def text_chunks(
    batch: pa.RecordBatch, column: str, bytes_at_once: int = BYTES_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts take about ``bytes_at_once``, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + bytes_at_once, side="right")))
        yield batch.slice(start, end - start)
        start = end


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions starts[i], starts[i] + 1, ... (lengths[i] of them) for each i in turn."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def cut_pieces(texts: pa.Array) -> pa.Array:
    """The marked pieces of each text as a list array; null texts count as empty."""
    texts = pc.fill_null(texts, "")
    odd = pc.match_substring_regex(texts, IRREGULAR)
    regular = pc.replace_substring(texts.filter(pc.invert(odd)), "\n", " \n")
    lists = pc.split_pattern(pc.binary_join_element_wise(MARK, regular, ""), " ")
    if not pc.any(odd).as_py():
        return lists
    cut = [[MARK + piece for piece in PIECE.findall(text)] for text in texts.filter(odd).to_pylist()]
    both = pa.concat_arrays([lists, pa.array(cut, lists.type)])
    odd = odd.to_numpy(zero_copy_only=False)
    return both.take(pa.array(np.argsort(np.r_[np.flatnonzero(~odd), np.flatnonzero(odd)])))


def restored(piece: str) -> str:
    """The characters of the text that a marked piece stands for."""
    if piece.startswith(MARK):
        return piece[1:]
    return piece if piece.startswith("\n") else " " + piece


class PieceEncoder:
    """Encodes texts with ``encode_new``, which maps a list of strings to lists of ids."""

    def __init__(self, encode_new: Callable[[list[str]], list[list[int]]]):
        self.encode_new = encode_new
        self.clear()

    def clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in order, and the bounds of each text in them (one more than texts)."""
        if len(self.places) > PIECES_KEPT:
            self.clear()
        lists = cut_pieces(texts)
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [word for word in words if word not in self.places]
        if new:
            self._learn(new)
        places = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        places = places[coded.indices.to_numpy(zero_copy_only=False)]
        lengths = self.lengths[places]
        ids = self.ids[ragged(self.starts[places], lengths)]
        piece_bounds = np.r_[0, np.cumsum(lengths)]
        text_bounds = np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]
        return ids, piece_bounds[text_bounds]

    def _learn(self, words: list[str]) -> None:
        found = self.encode_new([restored(word) for word in words])
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, starts])
        self.lengths = np.concatenate([self.lengths, lengths])
