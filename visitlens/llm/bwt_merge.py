"""Repeated windows of a set of strings, by merging Burrows-Wheeler transforms.

A symbol is a run of ``SYMBOL_BYTES`` bytes (as a hash), so a window of 200 bytes is four symbols,
and a suffix is preceded by the symbol that ends where it starts.  Each shard sorts its own
suffixes and keeps only the symbols before them, in that order: its transform.  Merging never sorts
the suffixes again.  It refines an interleaving of the shards: given the order by the first d
symbols, reading the preceding symbols in that order and dealing them out by value gives the order
by the first d + 1.  Neighbours that are still together after round d share a prefix of d symbols.
"""

from __future__ import annotations

import numpy as np

from visitlens.llm.hashing import BYTE_VALUES, U64, Stretches

SYMBOL_BYTES = 50
SHARD_BYTES = 1 << 18


class Shard:
    """The sorted suffixes of some strings and the symbols before them."""

    def __init__(self, data: np.ndarray, sizes: np.ndarray, symbols_deep: int):
        """Strings in a row, each at least one symbol long."""
        ends = np.cumsum(sizes)
        stretches = Stretches(BYTE_VALUES[data])
        # A string of n bytes has n + 1 suffixes; the last symbol's worth of them end the string.
        start = np.repeat(ends - sizes, sizes + 1)
        self.place = np.arange(len(start)) - np.repeat(np.arange(len(sizes)), sizes + 1)
        within = self.place - start
        size = np.repeat(sizes, sizes + 1)
        opens = within < SYMBOL_BYTES
        self.before = np.zeros(len(start), U64)
        at = self.place[~opens]
        self.before[~opens] = stretches.hashes(at - SYMBOL_BYTES, at) | U64(1)
        # The suffix one symbol earlier; before the first one stands the string's end.
        index = np.arange(len(start))
        self.previous = np.where(opens, index + (size - within) // SYMBOL_BYTES * SYMBOL_BYTES, index - SYMBOL_BYTES)
        self.order = index
        for _ in range(symbols_deep):
            self.order = self.previous[self.order][np.argsort(self.before[self.order], kind="stable")]
        self.transform = self.before[self.order]


def merge(shards: list[Shard], symbols_deep: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each suffix in merged order, and the interval of equal prefixes that it lies in."""
    source = np.repeat(np.arange(len(shards)), [len(s.order) for s in shards])
    transforms = np.concatenate([s.transform for s in shards])
    interval = np.zeros(len(source), np.int64)
    for _ in range(symbols_deep):
        symbol = np.empty(len(source), U64)
        symbol[np.argsort(source, kind="stable")] = transforms
        dealt = np.argsort(symbol, kind="stable")
        symbol, source, interval = symbol[dealt], source[dealt], interval[dealt]
        new = (symbol[1:] != symbol[:-1]) | (interval[1:] != interval[:-1])
        interval = np.concatenate(([0], np.cumsum(new)))
    return source, interval


def repeated_windows(data: np.ndarray, sizes: np.ndarray, window: int) -> np.ndarray:
    """For each byte, whether a window that starts there and ends in its string occurs at another place too."""
    deep = window // SYMBOL_BYTES
    if deep * SYMBOL_BYTES != window:
        raise ValueError(f"window must be a multiple of {SYMBOL_BYTES}")
    ends = np.cumsum(sizes)
    shards, cuts, low = [], [], 0
    while low < len(sizes):
        begin = ends[low] - sizes[low]
        high = max(low + 1, int(np.searchsorted(ends, begin + SHARD_BYTES, "right")))
        shards.append(Shard(data[begin:ends[high - 1]], sizes[low:high], deep))
        cuts.append(begin)
        low = high
    source, interval = merge(shards, deep)
    together = np.bincount(interval)[interval] > 1
    by_shard = np.argsort(source, kind="stable")
    place = np.concatenate([s.place[s.order] + cut for s, cut in zip(shards, cuts, strict=True)])
    tail = np.concatenate([np.repeat(np.cumsum(sizes_of), sizes_of + 1)[s.order] + cut for s, cut, sizes_of in
                           zip(shards, cuts, _split(sizes, shards), strict=True)])
    good = together[by_shard] & (place + window <= tail)
    out = np.zeros(len(data), bool)
    out[place[good]] = True
    return out


def _split(sizes: np.ndarray, shards: list[Shard]) -> list[np.ndarray]:
    out, low = [], 0
    for shard in shards:
        high = low + int(np.searchsorted(np.cumsum(sizes[low:] + 1), len(shard.order))) + 1
        out.append(sizes[low:high])
        low = high
    return out
