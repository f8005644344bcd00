"""Texts as flat arrays: words, word hashes and shingles of many documents at once.

These helpers run inside tasks on the Arrow batches Spark hands over.  A batch
is cut into blocks of a few megabytes, so memory does not follow the batch or
the partition; a single text longer than that is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
#: An odd factor and its inverse modulo 2**64, for polynomial hashes of byte ranges.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows; a null text is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return data + ((data - np.uint8(65) < 26).astype(np.uint8) << 5)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each row the number of its first word.

    Words are runs of bytes other than space and 0x09-0x0D; none crosses rows.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = (data != 32) & (data - np.uint8(9) > 4)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    ends[offsets[1:]] |= np.where(offsets[1:] > 0, inside[offsets[1:] - 1], False)
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(FACTOR))


class Powers:
    """Powers of FACTOR and INVERSE, kept between blocks and grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, length: int) -> None:
        if len(self.up) < length:
            steps = np.full(length, FACTOR, np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = INVERSE
            self.down = np.cumprod(steps, dtype=np.uint64)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """A 64-bit hash of each byte range that depends on its bytes only."""
    powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers.up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers.down[starts])


def shingle_sets(column: pa.Array, size: int, powers: Powers) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, sorted distinct hashes of its shingles) for every row.

    A shingle is ``size`` consecutive words after lower-casing A-Z.  A row with
    fewer words has its whole word sequence as one shingle, a row without words none.
    """
    for first_row, data, offsets in text_blocks(column):
        data = lower_ascii(data)
        starts, ends, first = word_bounds(data, offsets)
        words = range_hashes(data, starts, ends, powers)
        runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for k in range(size):
            runs = runs * np.uint64(FACTOR) + words[k:k + len(runs)]
        runs = mixed(runs)
        for row in range(len(offsets) - 1):
            a, b = int(first[row]), int(first[row + 1])
            if b - a >= size:
                hashes = np.sort(runs[a:b - size + 1])
                hashes = hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]
            elif b > a:
                whole = 0
                for word in words[a:b].tolist():
                    whole = (whole * FACTOR + word + b - a) & 0xFFFFFFFFFFFFFFFF
                hashes = mixed(np.array([whole], np.uint64))
            else:
                hashes = runs[:0]
            yield first_row + row, hashes
