"""Packing documents into token sequences along a space-filling curve.

A document's hashed vector (counts of its byte pairs) is projected to three
dimensions, and its cell there is numbered along a Hilbert curve.  Sorting by
that number puts similar documents next to each other, so that a training
sequence holds related texts.  Each range of the curve is tokenized and packed
by one task, without padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidewater.llm.text_arrays import Powers, lower_ascii, mixed, range_hashes, text_blocks, word_bounds

SEQUENCE_TOKENS = 2048
DIMENSIONS = 3
GRID_BITS = 10
#: Words a task remembers the tokens of before it starts afresh.
REMEMBERED = 1_000_000


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Position along the Hilbert curve of each row of coordinates in [0, 2**GRID_BITS)."""
    x = cells.T.astype(np.int64).copy()
    bit = 1 << (GRID_BITS - 1)
    while bit > 1:  # undo the rotations of the finer squares
        for axis in range(len(x)):
            turned = (x[axis] & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & (bit - 1))
            x[0] ^= np.where(turned, bit - 1, swap)
            x[axis] ^= swap
        bit >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (GRID_BITS - 1)
    while bit > 1:
        turn ^= np.where((x[-1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(GRID_BITS - 1, -1, -1):
        for axis in range(len(x)):
            keys = keys << 1 | (x[axis] >> bit) & 1
    return keys


#: Bits that hold one dimension's count when all are summed as one number, and the most bytes summed so.
COUNT_BITS = 21
SUMMED_BYTES = 1 << 20
#: For each byte pair, a one in the count of every dimension on whose positive side it lies.
SIDES = sum((mixed(np.arange(1, 65537, dtype=np.uint64)).view(np.int64) >> axis & 1) << COUNT_BITS * axis
            for axis in range(DIMENSIONS))


def projected(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean projection of each row's byte pairs, one column per dimension, each in [-1, 1]."""
    pairs = lower_ascii(data).astype(np.uint16)
    pairs[:-1] |= pairs[1:] << 8
    filled = np.flatnonzero(offsets[:-1] < offsets[1:])
    means = np.zeros((len(offsets) - 1, DIMENSIONS))
    if len(filled):
        cuts = np.union1d(offsets[filled], np.arange(0, len(data), SUMMED_BYTES))
        counts = np.add.reduceat(SIDES[pairs], cuts)
        rows, lengths = np.searchsorted(cuts, offsets[filled]), np.diff(offsets)[filled]
        for axis in range(DIMENSIONS):
            positive = np.add.reduceat(counts >> COUNT_BITS * axis & ((1 << COUNT_BITS) - 1), rows)
            means[filled, axis] = (2 * positive - lengths) / lengths
    return means


@F.arrow_udf(LongType())
def curve_key(texts: pa.Array) -> pa.Array:
    """Hilbert key of each text; texts without words share the centre."""
    keys = np.zeros(len(texts), np.int64)
    for first, data, offsets in text_blocks(texts):
        grid = 1 << GRID_BITS
        cells = np.clip((projected(data, offsets) * 2 + 0.5) * grid, 0, grid - 1).astype(np.int64)
        keys[first:first + len(cells)] = hilbert_keys(cells)
    return pa.array(keys)


class WordTokenizer:
    """Token ids of texts, with each distinct word tokenized once.

    Valid for tokenizers that never join characters across white space.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.powers = Powers()
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.bounds = np.zeros(1 << 16, np.int64)

    def learn(self, hashes: list[int], words: list[str]) -> None:
        starts = np.cumsum([0] + [len(w) + 1 for w in words])
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        at = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
        counts = np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(words))
        known = len(self.place)
        used = int(self.bounds[known])
        while len(self.ids) < used + len(at):
            self.ids = np.concatenate((self.ids, np.empty_like(self.ids)))
        while len(self.bounds) <= known + len(words):
            self.bounds = np.concatenate((self.bounds, np.zeros_like(self.bounds)))
        self.ids[used:used + len(at)] = found.ids
        self.bounds[known + 1:known + 1 + len(words)] = used + np.cumsum(counts)
        self.place.update(zip(hashes, range(known, known + len(words)), strict=True))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the ids of each text."""
        for _, data, offsets in text_blocks(texts):
            starts, ends, first = word_bounds(data, offsets)
            if len(self.place) > REMEMBERED:
                self.forget()
            hashes, example, word = np.unique(range_hashes(data, starts, ends, self.powers),
                                              return_index=True, return_inverse=True)
            hashes = hashes.tolist()
            new = [k for k, h in enumerate(hashes) if h not in self.place]
            if new:
                raw = data.tobytes()
                self.learn([hashes[k] for k in new],
                           [raw[starts[i]:ends[i]].decode("utf-8", "replace") for i in example[new]])
            place = np.fromiter(map(self.place.__getitem__, hashes), np.int64, len(hashes))[word]
            begin, length = self.bounds[place], self.bounds[place + 1] - self.bounds[place]
            sums = np.concatenate(([0], np.cumsum(length)))
            ids = self.ids[np.repeat(begin - sums[:-1], length) + np.arange(sums[-1])]
            cuts = sums[first]
            for row in range(len(offsets) - 1):
                yield ids[cuts[row]:cuts[row + 1]]


def shared_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, with the words it has learned.

    It is kept with its class: a worker that has not installed the package gets
    functions anew with each task, but the class only once.
    """
    if getattr(WordTokenizer, "shared_path", None) != path:
        WordTokenizer.shared_path, WordTokenizer.shared = path, WordTokenizer(path)
    return WordTokenizer.shared


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64()), ("ids", pa.list_(pa.int32()))])


class Packer:
    """Cuts a stream of documents into full sequences, and what is left into powers of two."""

    def __init__(self, sequence_tokens: int, first_sequence: int, with_ids: bool) -> None:
        self.room = self.size = sequence_tokens
        self.sequence, self.with_ids = first_sequence, with_ids
        self.open: list[tuple] = []
        self.rows: list[tuple] = []

    def place(self, doc: int, start: int, ids: np.ndarray, total: int, offset: int) -> None:
        self.rows.append((doc, start, len(ids), zlib.crc32(ids), total, self.sequence, offset,
                          ids.astype(np.int32) if self.with_ids else None))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.place(doc, start, ids, total, offset)
            offset += len(ids)
        self.sequence += 1

    def add(self, doc: int, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            piece = ids[start:start + self.room]
            self.open.append((doc, start, piece, len(ids)))
            start += len(piece)
            self.room -= len(piece)
            if not self.room:
                self.close(self.open)
                self.open, self.room = [], self.size

    def finish(self) -> None:
        left = self.size - self.room
        while left:
            size = 1 << (left.bit_length() - 1)
            taken, room = [], size
            while room:
                doc, start, ids, total = self.open.pop(0)
                taken.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    self.open.insert(0, (doc, start + room, ids[room:], total))
                room -= min(room, len(ids))
            self.close(taken)
            left -= size

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[] for _ in PIECES]
        self.rows = []
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)


def _pack(tokenizer_file: str, end_id: int, sequence_tokens: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_file)
        packer = Packer(sequence_tokens, TaskContext.get().partitionId() << 33, with_ids)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for doc, tokens in zip(ids, tokenizer.encode(batch.column(1)), strict=True):
                packer.add(doc, np.append(tokens, np.uint32(end_id)))
                if len(packer.rows) > 5000:
                    yield packer.batch()
        packer.finish()
        yield packer.batch()
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1,
                   sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = True,
                   text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Pack whole documents, neighbours on the curve side by side, into token sequences.

    A document is its token ids followed by ``end_id``; a null text is empty.
    Sequences are full; only the last tokens of each range of the curve go to
    shorter ones, whose lengths are powers of two and need no padding either.
    Repeated rows are packed as often as they occur; an empty input gives no pieces.

    One row for each piece of a document: doc_id, start (tokens of the
    document before it), length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), doc_tokens, sequence_id, offset in the sequence,
    and the ids themselves unless ``with_ids`` is false.
    """
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
              " sequence_id long, offset long, ids array<int>")
    text = F.col(text_col)
    packed = (docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), curve_key(text).alias("key"))
              .repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
              .select("doc_id", "text")
              .mapInArrow(_pack(tokenizer_file, end_id, sequence_tokens, with_ids), schema))
    return packed if with_ids else packed.drop("ids")


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of the whole documents table, without their ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, default_tokenizer(), with_ids=False)
