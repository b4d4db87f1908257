"""Counting the words of many texts by sorting pointers to where they start."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from visitlens.llm.hashing import WordTable

#: Terms are runs of ASCII letters and non-ASCII characters.
TERM_SEPARATORS = bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
TERMS = WordTable(TERM_SEPARATORS, fold_case=True)
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] = _FOLDED[97:123]
#: Bytes that are compared at once.
SYMBOL = 8
_KEEP = np.array([0, *(~np.uint64((1 << 8 * (SYMBOL - n)) - 1) for n in range(1, SYMBOL)), ~np.uint64(0)], np.uint64)


def sorted_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the words by their bytes, and where each run of equal words starts in it.

    A multikey quicksort over symbols of eight bytes: pointers are sorted by one symbol, then only
    runs that are equal so far and go on are sorted by the next.  Equal words keep their order.  A
    word never holds a zero byte, so one that has ended sorts before those that it begins."""
    padded = np.concatenate((data, np.zeros(SYMBOL, np.uint8)))
    symbols = np.lib.stride_tricks.sliding_window_view(padded, SYMBOL)
    order, new = np.arange(len(starts)), np.zeros(len(starts), bool)
    new[:1] = True
    open_, at = np.arange(len(starts)), 0
    while len(open_):
        pointers = order[open_]
        left = np.clip(ends[pointers] - starts[pointers] - at, 0, SYMBOL)
        value = np.ascontiguousarray(symbols[np.minimum(starts[pointers] + at, len(data))]).view(">u8")[:, 0].astype(np.uint64) & _KEEP[left]
        run = np.cumsum(new[open_])
        by = np.lexsort((value, run)) if at else np.argsort(value, kind="stable")
        order[open_] = pointers[by]
        value, left, run = value[by], left[by], run[by]
        new[open_[1:]] |= (value[1:] != value[:-1]) & (run[1:] == run[:-1])
        # What goes on: words with more bytes, in runs of at least two.
        starts_here = new[open_]
        alone = starts_here & np.append(starts_here[1:], True)
        open_, at = open_[(left == SYMBOL) & ~alone], at + SYMBOL
    return order, np.flatnonzero(new)


def gathered(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``data`` as a column of texts."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    place = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[place])).cast(pa.string())


def count_terms(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Term, group, occurrences and documents for each term and group in the given texts.

    ``group`` numbers the group of each text."""
    starts, ends, before = TERMS.split(data, offsets)
    data = _FOLDED[data]
    order, runs = sorted_runs(data, starts, ends)
    text = np.repeat(np.arange(len(group)), np.diff(before))[order]
    run = np.repeat(np.arange(len(runs)), np.diff(np.append(runs, len(order))))
    # Within a run, pointers go from text to text.
    first = np.ones(len(order), bool)
    first[1:] = (run[1:] != run[:-1]) | (text[1:] != text[:-1])
    groups = int(group.max(initial=0)) + 1
    key, place = np.unique(run * groups + group[text], return_inverse=True)
    words = order[runs[key // groups]]
    return (gathered(data, starts[words], ends[words]), key % groups, np.bincount(place, minlength=len(key)),
            np.bincount(place, weights=first, minlength=len(key)).astype(np.int64))
