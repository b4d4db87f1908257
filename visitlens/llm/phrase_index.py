"""An FM-index over word sequences, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling."""
    n = len(symbols)
    rank, width = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    while True:
        later = np.zeros(n, np.int64)
        later[:max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.empty(n, np.int64)
        new[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if n == 0 or new[order[-1]] == n - 1:
            return order
        rank, width = new, width * 2


class WaveletRanks:
    """How often a symbol occurs before a position: one bit vector for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            bit = (symbols >> shift) & 1
            ones = np.concatenate(([0], np.cumsum(bit)))
            self.levels.append((shift, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        first = np.zeros_like(position)
        for shift, ones, zeros in self.levels:
            one = (symbol >> shift) & 1 == 1
            position = np.where(one, zeros + ones[position], position - ones[position])
            first = np.where(one, zeros + ones[first], first - ones[first])
        return position - first


class PhraseIndex:
    """Backward search for phrases in a sequence of symbols from 1 on; 0 separates texts."""

    def __init__(self, symbols: np.ndarray):
        text = np.concatenate((symbols.astype(np.int64), [0]))
        # Separators differ from each other, so no two suffixes are equal beyond one.
        gaps = np.flatnonzero(text == 0)
        distinct = text + len(gaps)
        distinct[gaps] = np.arange(len(gaps))[::-1]
        order = suffix_order(distinct)
        self.last = text[order - 1]
        self.ranks = WaveletRanks(self.last, max(1, int(text.max()).bit_length()))
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.size = len(text)
        sampled = order % SAMPLE_EVERY == 0
        self.sampled = sampled | (self.last == 0)
        self.places = order[self.sampled]
        self.place_of = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of sorted suffixes that start with each phrase (rows of equal length)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        live = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            symbol = column[live]
            known = symbol < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.before[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.ranks.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of sorted suffixes: step back until one whose position is kept."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            symbol = self.last[rows[walking]]
            rows[walking] = self.before[symbol] + self.ranks.rank(symbol, rows[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.places[self.place_of[rows]] + steps
