"""Stretches of a text that repeat themselves: lists, refrains and stuck generators.

Each batch of documents becomes one sequence of word numbers.  Recompression
turns it into a run-length grammar: equal neighbours become one symbol, then
chosen pairs do, until little is left.  Equal stretches are cut alike at every
level, so the grammar tells how far two places agree by walking up and down its
levels, without a suffix array.  A run of period q holds a point of a grid of
width q that agrees with the point q words on; those are extended both ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text_arrays import mixed, text_blocks, word_bounds

#: A grammar level this short is compared symbol by symbol.
TOP_SYMBOLS = 32
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(RUN)), ("text", pa.large_string())])


class Level(NamedTuple):
    """A symbol sequence, the parent of each symbol, and the first child of each parent (and the end)."""
    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool


class RunLengthGrammar:
    """Levels of a sequence, each made from the one below when a comparison first needs it."""

    def __init__(self, sequence: np.ndarray) -> None:
        self.levels: list[Level] = []
        self.top = sequence
        self.names = int(sequence.max()) + 1

    def grow(self) -> None:
        """Replace either repeated symbols or chosen pairs in the top sequence by new symbols."""
        top, blocks = self.top, len(self.levels) % 2 == 0
        if blocks:
            begins = np.concatenate(([True], top[1:] != top[:-1]))
        else:  # a symbol is a left or a right half, and a left one takes a right one behind it
            right = mixed(top.astype(np.uint64) + np.uint64(len(self.levels) << 40)) & np.uint64(1) == 1
            begins = np.concatenate(([True], right[:-1] | ~right[1:]))
        first = np.append(np.flatnonzero(begins), len(top))
        merged = np.flatnonzero(np.diff(first) > 1)
        above = top[first[:-1]]
        if len(merged):
            second = np.diff(first)[merged] if blocks else top[first[merged] + 1]
            pairs, name = np.unique(above[merged] << 32 | second, return_inverse=True)
            above[merged] = self.names + name
            self.names += len(pairs)
        self.levels.append(Level(top, np.cumsum(begins) - 1, first, blocks))
        self.top = above

    def agreement(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many symbols agree from each pair of different places on, forwards (1) or backwards (-1).

        Some symbol that occurs only once must end the agreement before the sequence does.
        """
        number, p, q = np.arange(len(left)), left.copy(), right.copy()
        stopped: list[tuple[np.ndarray, ...]] = []
        while len(number):
            if len(self.levels) == len(stopped):
                if len(self.top) <= TOP_SYMBOLS:
                    break
                self.grow()
            level = self.levels[len(stopped)]
            same = level.symbols[p] == level.symbols[q]
            p_left, q_left = remaining(level, p, step), remaining(level, q, step)
            aligned = remaining(level, p, -step) + remaining(level, q, -step) == 2
            moved = np.where(same & ~aligned, np.minimum(p_left, q_left), 0) * step
            p, q = p + moved, q + moved
            rises = same & (aligned | (p_left == q_left))
            stopped.append((number[~rises], p[~rises], q[~rises]))
            number, p, q = number[rises], level.parent[p[rises]], level.parent[q[rises]]
        going = np.arange(len(number))
        while len(going := going[self.top[p[going]] == self.top[q[going]]]):
            p[going] += step
            q[going] += step
        for depth in range(len(stopped) - 1, -1, -1):
            level = self.levels[depth]
            p, q = ((level.first[x] if step > 0 else level.first[x + 1] - 1) for x in (p, q))
            shared = np.minimum(remaining(level, p, step), remaining(level, q, step)) if level.blocks else 1
            moved = np.where(level.symbols[p] == level.symbols[q], shared, 0) * step
            number, p, q = (np.concatenate(x) for x in zip((number, p + moved, q + moved), stopped[depth], strict=True))
        lengths = np.empty(len(left), np.int64)
        lengths[number] = (p - left[number]) * step
        return lengths


def remaining(level: Level, place: np.ndarray, step: int) -> np.ndarray:
    """Symbols from a place to the end of its parent, itself included, in the direction of ``step``."""
    parent = level.parent[place]
    return level.first[parent + 1] - place if step > 0 else place - level.first[parent] + 1


def runs_of(sequence: np.ndarray, reach: np.ndarray, min_length: int) -> tuple[np.ndarray, ...]:
    """Start, length and smallest period of every run of at least ``min_length`` symbols and two periods.

    ``reach[q]`` bounds the part of the sequence that can hold a run of period q.
    """
    places, periods = [], []
    for period in range(1, len(reach)):
        width = max(min_length - period, period)
        end = reach[period]
        hits = np.flatnonzero(sequence[:end - period:width] == sequence[period:end:width]) * width
        if len(hits):
            places.append(hits)
            periods.append(np.full(len(hits), period))
    if not places:
        return (np.empty(0, np.int64),) * 3
    place, period = np.concatenate(places), np.concatenate(periods)
    if min_length > 3:  # such a run agrees at two neighbouring places at least
        near = sequence[place + 1] == sequence[np.minimum(place + 1 + period, len(sequence) - 1)]
        near |= sequence[place - 1] == sequence[place - 1 + period]
        place, period = place[near], period[near]
    grammar = RunLengthGrammar(sequence)
    before = grammar.agreement(place - 1, place - 1 + period, -1)
    length = before + grammar.agreement(place, place + period, 1) + period
    start = place - before
    long = length >= np.maximum(min_length, 2 * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)  # a multiple of the period gives the same stretch again
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    return start[new], length[new], period[new]


def block_runs(ids: pa.Array, data: np.ndarray, offsets: np.ndarray, min_length: int) -> pa.RecordBatch:
    """The runs and the text without repeats of each document of one block."""
    starts, ends, first = word_bounds(data, offsets)
    sizes = np.diff(first)
    lengths = ends - starts
    letters = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    letters = data[letters]
    word_offsets = np.concatenate(([0], np.cumsum(lengths)))
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(word_offsets.astype(np.int64)), pa.py_buffer(letters)])
    words = words.dictionary_encode().indices.to_numpy().astype(np.int64) if len(starts) else np.empty(0, np.int64)

    # Longest documents first, each after a symbol of its own, so that long periods look at long documents only.
    order = np.argsort(-sizes, kind="stable")
    begin = np.cumsum(sizes[order] + 1) - sizes[order]
    sequence = np.arange(len(words) + len(sizes) + 1) + len(words)
    at = np.repeat(begin - np.cumsum(sizes[order]) + sizes[order], sizes[order]) + np.arange(len(words))
    source = np.repeat(first[:-1][order] - np.cumsum(sizes[order]) + sizes[order], sizes[order]) + np.arange(len(words))
    sequence[at] = words[source]
    longest = int(sizes.max(initial=0))
    fitting = np.searchsorted(-sizes[order], -2 * np.arange(longest // 2 + 1), "right")
    reach = np.append(begin + sizes[order], 0)[fitting - 1]
    start, length, period = runs_of(sequence, reach, min_length)

    row = np.searchsorted(begin, start, "right") - 1
    start, row = start - begin[row], order[row]
    order = np.lexsort((period, start, row))
    start, length, period, row = start[order], length[order], period[order], row[order]
    run_offsets = np.searchsorted(row, np.arange(len(sizes) + 1)).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], fields=list(RUN))

    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, first[row] + start + period, 1)
    np.add.at(cover, first[row] + start + length, -1)
    keep = np.cumsum(cover)[:-1] == 0
    spaced = np.full(len(letters) + len(words), 32, np.uint8)
    spaced[np.arange(len(letters)) + np.repeat(np.arange(len(words)), lengths)] = letters
    kept_before = np.concatenate(([0], np.cumsum(keep)))[first]
    room = (lengths + 1)[keep]
    held = np.repeat(keep, lengths + 1)
    ends_at = np.concatenate(([0], np.cumsum(room)))[kept_before]
    spaced = spaced[held]
    some = np.diff(kept_before) > 0
    inner = np.ones(len(spaced), bool)
    inner[ends_at[1:][some] - 1] = False  # no space after a document's last word
    text_offsets = ends_at - np.concatenate(([0], np.cumsum(some)))
    text = pa.LargeStringArray.from_buffers(
        len(sizes), pa.py_buffer(text_offsets.astype(np.int64)), pa.py_buffer(spaced[inner]))
    return pa.record_batch([ids, pa.ListArray.from_arrays(run_offsets, runs), text], schema=FOUND)


def _find(min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                yield block_runs(batch.column(0).slice(row, len(offsets) - 1), data, offsets, min_length)
    return run


def periodic_runs(docs: DataFrame, min_length: int = 12, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every stretch of words that repeats itself, and each text with one copy of what repeats.

    Words are what spaces and the characters 0x09-0x0D leave.  A run is a
    stretch of at least ``min_length`` words and two periods, its smallest
    period being q: words q apart are equal, and no neighbouring word extends
    it.  A word is dropped if any run holds it after that run's first q words.

    Returns doc_id, runs (start, length and period in words, by start and
    period) and text (the words that stay, one space between them).  A null or
    blank text has no runs and an empty text.  Repeated rows are answered one
    by one, other columns are ignored, an empty table gives an empty result,
    and a text of any length is taken whole, as a block of its own.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_find(min_length), "doc_id long, runs array<struct<start:long,length:long,period:long>>,"
                                              " text string")
