"""Vectorised hashing of words and windows over whole Arrow text batches.

Texts are handled as UTF-8 bytes.  A hash is a polynomial over the ring of 64-bit
integers with an odd base, so that the hash of any stretch comes from one product
and one sum, whatever its length; ``mix`` spreads the bits afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
SPAN_BYTES = 1 << 20


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(size: int, base: int = BASE) -> np.ndarray:
    """base ** 0 .. base ** (size - 1), modulo 2 ** 64."""
    return _powers(base, 1 << max(21, int(size).bit_length()))[:size]


def inverse_powers(size: int, base: int = BASE) -> np.ndarray:
    return powers(size, pow(base, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


#: One fixed random-looking value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * U64(BASE))


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    # Filling in copies all texts, even if none is null.
    texts = (pc.fill_null(texts, "") if texts.null_count else texts).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def spans(offsets: np.ndarray, size: int = SPAN_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes, so that temporary arrays stay small."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, min(high, rows)
        low = min(high, rows)


class WordTable:
    """Which bytes belong to words, and the value of each in a word's hash."""

    def __init__(self, separators: bytes, fold_case: bool):
        self.inside = np.ones(256, bool)
        self.inside[np.frombuffer(separators, np.uint8)] = False
        self.values = BYTE_VALUES.copy()
        if fold_case:
            self.values[65:91] = self.values[97:123]
        self.values[~self.inside] = 0

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of each word, and for each row the number of words before it."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        inside = self.inside[data]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        before = np.concatenate(([False], inside[:-1])) & ~first[:-1]
        after = np.concatenate((inside[1:], [False])) & ~first[1:]
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, offsets)

    def hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The hash of each word that starts at ``starts``."""
        if not len(starts):
            return np.zeros(0, U64)
        weighted = self.values[data] * powers(len(data))
        return mix(np.add.reduceat(weighted, starts) * inverse_powers(len(data))[starts])


#: Words as runs of anything but blank, tab and line breaks.
SPACE_SEPARATORS = bytes([0x20, *range(0x09, 0x0E)])
#: Words as runs of ASCII letters, digits and non-ASCII characters.
MARK_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


class Stretches:
    """Hashes of arbitrary stretches of a sequence, from running sums."""

    def __init__(self, items: np.ndarray):
        self.sums = np.concatenate(([U64(0)], np.cumsum(items * powers(len(items)), dtype=U64)))
        self.inverse = inverse_powers(len(items) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(U64))

    def rolling(self, width: int) -> np.ndarray:
        """The hash of every stretch of ``width`` items."""
        sums = self.sums[width:] - self.sums[:-width]
        sums *= self.inverse[:len(sums)]
        sums += U64(width)
        return mix(sums)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width`` consecutive values."""
    out, have = values, 1
    while have * 2 <= width:
        out = np.minimum(out[:-have], out[have:]) if len(out) > have else out[:0]
        have *= 2
    rest = width - have
    if rest:
        out = np.minimum(out[:-rest], out[rest:]) if len(out) > rest else out[:0]
    return out


def as_long(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def lookup(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return sorted_keys[at] == keys


def grouped(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorting order by the keys (the first counts most) and where each group of equal keys starts in it."""
    order = np.lexsort(keys[::-1])
    if not len(order):
        return order, np.zeros(0, np.int64)
    new = np.zeros(len(order), bool)
    new[0] = True
    for k in keys:
        s = k[order]
        new[1:] |= s[1:] != s[:-1]
    return order, np.flatnonzero(new)
