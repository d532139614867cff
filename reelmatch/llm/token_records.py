"""Token ids of a corpus as length-delimited binary records with an offset index.

Documents are written in ascending doc_id order, null ids first.  Each record
of a ``.tokens`` file is

    length (u64) | masked checksum of the length (u32)
    payload: the ids, END_ID last | masked checksum of the payload (u32)

all little-endian.  Ids take two bytes each where the vocabulary allows it,
else four.  The ``.index`` file beside it has one fixed-size entry per record
(``INDEX``), so single records can be read in any order.  Files are written
under a name of their own attempt and then renamed, so a task that runs twice
leaves one whole file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from reelmatch.llm.bpe import SPLIT
from reelmatch.llm.pieces import PieceEncoder, text_chunks
from reelmatch.llm.tables import read_corpus_table, ship_package
from reelmatch.session import fresh_path

END_ID = 0
INDEX = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("offset", "<u8"), ("tokens", "<u8")])
# Byte-level vocabularies write printable bytes as themselves and the others,
# in order, as the characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - PRINTABLE))}
SPACE = chr(BYTE_CHARACTERS[32])
# More text at a time means fewer words looked up twice, but more memory.
BYTES_AT_ONCE = 4 << 20
FILE_SCHEMA = "path string, id_bytes int, records long, tokens long"


def masked_checksum(data: bytes) -> int:
    """CRC-32 rotated and shifted, so that checksums of data holding checksums stay sound."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = len(payload).to_bytes(8, "little")
    return b"".join(
        (length, masked_checksum(length).to_bytes(4, "little"), payload, masked_checksum(payload).to_bytes(4, "little"))
    )


def read_record(file, offset: int) -> bytes:
    """The payload of the record at ``offset``; raises ValueError where a checksum is wrong."""
    file.seek(offset)
    head = file.read(12)
    if masked_checksum(head[:8]).to_bytes(4, "little") != head[8:]:
        raise ValueError(f"damaged length of the record at {offset}")
    size = int.from_bytes(head[:8], "little")
    payload, check = file.read(size), file.read(4)
    if len(payload) < size or masked_checksum(payload).to_bytes(4, "little") != check:
        raise ValueError(f"damaged record at {offset}")
    return payload


def word_encoder(definition: str) -> Callable[[list[str]], list[list[int]]]:
    """A function that maps texts to their ids under the byte-level BPE tokenizer ``definition``.

    The model is asked for each distinct word.  A whole encoding also works
    out offsets, which take most of its time and are not needed here.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    split, tokenize = regex.compile(SPLIT), tokenizer.model.tokenize

    def ids_of(word: str) -> list[int]:
        if word.isascii() and word.isprintable():
            characters = word.replace(" ", SPACE)
        else:
            characters = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return [token.id for token in tokenize(characters)]

    def encode(pieces: list[str]) -> list[list[int]]:
        known: dict[str, list[int]] = {}
        found = []
        for piece in pieces:
            # A space and ASCII letters are one word; others are split by the pattern.
            words = (piece,) if piece.isascii() and piece[:1] == " " and piece[1:].isalpha() else split.findall(piece)
            ids = []
            for word in words:
                if word not in known:
                    known[word] = ids_of(word)
                ids += known[word]
            found.append(ids)
        return found

    return encode


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> PieceEncoder:
    """One encoder per Python worker; its cache of pieces outlives a task."""
    return PieceEncoder(word_encoder(definition))


def write_token_records(docs: DataFrame, definition: str, target: str) -> list:
    """Write the ids of every text of ``docs`` under the new folder ``target``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer.  Returns
    one row per file in document order: path, id_bytes, records and tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)
    id_type = np.dtype("<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "<u4")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(shared.value)
        task = TaskContext.get()
        files, folder = fs.FileSystem.from_uri(target)
        files.create_dir(folder, recursive=True)
        final = f"{folder}/part-{task.partitionId():06d}"
        attempt = f"{final}.attempt-{task.taskAttemptId()}"
        offset, tokens, records = 0, 0, 0
        with files.open_output_stream(f"{attempt}.tokens") as out, files.open_output_stream(f"{attempt}.index") as index:
            for batch in batches:
                for part in text_chunks(batch, "text", BYTES_AT_ONCE):
                    ids, bounds = encoder.encode(part.column("text"))
                    entries = np.zeros(len(part), INDEX)
                    for row, doc_id in enumerate(part.column("doc_id").to_pylist()):
                        sequence = np.append(ids[bounds[row] : bounds[row + 1]], END_ID)
                        record = frame(sequence.astype(id_type).tobytes())
                        out.write(record)
                        entries[row] = (doc_id or 0, doc_id is not None, offset, len(sequence))
                        offset += len(record)
                    index.write(entries.tobytes())
                    tokens += int(entries["tokens"].sum())
                    records += len(part)
        for kind in ("tokens", "index"):
            files.move(f"{attempt}.{kind}", f"{final}.{kind}")
        path = f"{target}/part-{task.partitionId():06d}"
        yield pa.RecordBatch.from_pylist(
            [{"path": path, "id_bytes": id_type.itemsize, "records": records, "tokens": tokens}],
            pa.schema([("path", pa.string()), ("id_bytes", pa.int32()), ("records", pa.int64()), ("tokens", pa.int64())]),
        )

    ordered = docs.select("doc_id", "text").orderBy("doc_id")
    return sorted(ordered.mapInArrow(write, FILE_SCHEMA).collect(), key=lambda file: file.path)


def read_token_records(spark: SparkSession, files: list) -> DataFrame:
    """Read written files back, verifying every checksum.

    One row per document: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (of the ids as little-endian unsigned 32-bit
    integers), end id included.
    """
    starts = np.cumsum([0, *(file.tokens for file in files)]).tolist()
    listed = [(file.path, file.id_bytes, start) for file, start in zip(files, starts, strict=False)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from _read_file(file["path"], file["id_bytes"], file["start"])

    table = spark.createDataFrame(listed, "path string, id_bytes int, start long")
    return table.repartition(max(1, len(listed))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def _read_file(path: str, id_bytes: int, start: int, at_once: int = 10_000) -> Iterator[pa.RecordBatch]:
    files, base = fs.FileSystem.from_uri(path)
    with files.open_input_stream(f"{base}.index") as index:
        entries = np.frombuffer(index.read(), INDEX)
    starts = start + np.cumsum(entries["tokens"]).astype(np.int64) - entries["tokens"].astype(np.int64)
    with files.open_input_file(f"{base}.tokens") as tokens:
        for first in range(0, len(entries), at_once):
            part = entries[first : first + at_once]
            sums = []
            for offset in part["offset"].tolist():
                ids = np.frombuffer(read_record(tokens, offset), f"<u{id_bytes}")
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(part["doc_id"], mask=part["has_id"] == 0),
                    pa.array(starts[first : first + at_once]),
                    pa.array(part["tokens"].astype(np.int64)),
                    pa.array(sums, pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids as binary records, and return what the files hold."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs = read_corpus_table(spark, folder, "documents")
    target = fresh_path(spark, "token_records")
    return read_token_records(spark, write_token_records(docs, definition, target))
