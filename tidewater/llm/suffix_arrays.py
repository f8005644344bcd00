"""Sorted suffixes of many short byte strings at once, and how far neighbours in that order agree."""

from __future__ import annotations

import numpy as np

#: Ends every string; a byte that UTF-8 never uses.  Each occurrence counts as a different, last symbol.
END = 0xFF
#: Stretches of the text whose common prefixes are found side by side.
LANES = 1 << 16


def first_words(data: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as a number, with END for all bytes after an END."""
    words = np.concatenate((data, np.full(8, END, np.uint8))).astype(np.uint64)
    for size in (1, 2, 4):
        words = words[:-size] << np.uint64(8 * size) | words[size:]
    words = words[:len(data)]
    near = left < 8
    words[near] |= (np.uint64(1) << (np.uint64(64) - np.uint64(8) * left[near].astype(np.uint64)) % np.uint64(64)) \
        - np.uint64(1)
    words[left == 0] = np.uint64(0xFFFFFFFFFFFFFFFF)
    return words


def suffix_order(words: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Places in the order of the suffixes that begin there, by Larsson and Sadakane's refinement.

    Suffixes start out in groups of equal first 8 bytes.  In each round the
    groups that are left are sorted by the group of the suffix as many bytes
    further on as are sorted already, which doubles that number.
    """
    order = np.argsort(words, kind="stable")
    places = np.arange(len(order))
    begins = np.ones(len(order) + 1, bool)
    begins[1:-1] = (words[order[1:]] != words[order[:-1]]) | (left[order[1:]] < 8)
    group = np.empty(len(order), np.int64)
    group[order] = np.maximum.accumulate(np.where(begins[:-1], places, 0))
    sorted_bytes = 8
    while len(open_places := np.flatnonzero(~(begins[:-1] & begins[1:]))):
        suffixes = order[open_places]
        keys = group[suffixes] << 32 | group[suffixes + sorted_bytes]
        by_key = np.argsort(keys)
        suffixes, keys = suffixes[by_key], keys[by_key]
        order[open_places] = suffixes
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        begins[open_places] = new
        group[suffixes] = np.maximum.accumulate(np.where(new, open_places, 0))
        sorted_bytes *= 2
    return order


def agreement_with_previous(order: np.ndarray, words: np.ndarray, left: np.ndarray,
                            most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the place before it in the order, and the length of their common prefix up to ``most``.

    Kasai's rule: the suffix one byte further on shares at most one byte less.
    It is followed through many stretches of the text side by side.
    """
    before = np.empty(len(order), np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = order[0]
    shared = np.zeros(len(order), np.int64)
    stretch = -(-len(order) // LANES)
    starts = np.arange(0, len(order), stretch)
    length = np.zeros(len(starts), np.int64)
    for step in range(stretch):
        here = starts + step
        here = here[:np.searchsorted(here, len(order))]
        other = before[here]
        limit = np.minimum(np.minimum(left[here], left[other]), most)
        length = np.minimum(np.maximum(length[:len(here)] - 1, 0), limit)
        going = np.flatnonzero(length < limit)
        while len(going):
            at = length[going]
            differs = words[here[going] + at] ^ words[other[going] + at]
            highest = differs & ~(differs >> np.uint64(1))  # keeps the highest bit, and rounds down as a float
            equal = 8 - (np.frexp(highest.astype(np.float64))[1] + 7) // 8
            length[going] = at + equal
            going = going[(equal == 8) & (length[going] < limit[going])]
        length = np.minimum(length, limit)
        shared[here] = length
    shared[order[0]] = 0
    return before, shared
