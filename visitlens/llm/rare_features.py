"""Similarity digests of texts from their least probable byte windows."""

from __future__ import annotations

import base64

import numpy as np

from visitlens.llm.hashing import BYTE_VALUES, Stretches, sliding_min, spans

#: Short enough that a text of 60 bytes has several features, and its half some of its own.
WINDOW_BYTES = 12
#: Windows in a row of which the rarest is a candidate, and how often it must be to become a feature.
NEIGHBOURS, LEAST_WINS = 8, 2
#: Levels of entropy that are told apart, 100 for each bit a byte.
LEVELS = round(100 * np.log2(WINDOW_BYTES))
#: Windows below this level are runs and patterns that say little about a text.
LOWEST_LEVEL = 200
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5

_SUMS = np.arange(WINDOW_BYTES + 1) * np.log2(np.maximum(1, np.arange(WINDOW_BYTES + 1)))
_STEPS = np.round(np.diff(_SUMS) * (1 << 20)).astype(np.int64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy of each window of ``WINDOW_BYTES`` bytes as a level from 0 to ``LEVELS``.

    Moving a window on by a byte changes the counts of two byte values only, so running sums of the
    changes give every window's entropy."""
    if len(data) < WINDOW_BYTES:
        return np.zeros(0, np.int64)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for j in range(1, WINDOW_BYTES):
        same = (data[j:] == data[:-j]).view(np.uint8)
        before[j:] += same
        after[:-j] += same
    entered = np.cumsum(_STEPS[before])[WINDOW_BYTES - 1:]
    left = np.concatenate(([0], np.cumsum(_STEPS[after[:-WINDOW_BYTES]])))
    bits = np.log2(WINDOW_BYTES) - (entered - left) / (WINDOW_BYTES << 20)
    return np.clip(np.round(bits * 100), 0, LEVELS).astype(np.int64)


def _whole(size: int, offsets: np.ndarray, width: int) -> np.ndarray:
    """Which of ``size`` windows lie in one text."""
    out = np.ones(size, bool)
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        out[max(begin, end - width + 1):end] = False
    return out


def level_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many windows of the texts have each level."""
    out = np.zeros(LEVELS + 1, np.int64)
    for low, high in spans(offsets):
        at = offsets[low:high + 1]
        levels = entropy_levels(data[at[0]:at[-1]])
        out += np.bincount(levels[_whole(len(levels), at - at[0], WINDOW_BYTES)], minlength=LEVELS + 1)
    return out


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """The rank of each level, rarest first; levels that say little come last."""
    out = np.empty(LEVELS + 1, np.int64)
    out[np.argsort(counts, kind="stable")] = np.arange(LEVELS + 1)
    out[:LOWEST_LEVEL] = LEVELS + 1
    return out


def digests(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> list[np.ndarray]:
    """For each text a chain of Bloom filters, as rows of bits; a text without features gives one for the whole text."""
    out: list[np.ndarray] = []
    for low, high in spans(offsets):
        at = offsets[low:high + 1] - offsets[low]
        own = data[offsets[low]:offsets[high]]
        stretches = Stretches(BYTE_VALUES[own])
        chosen = np.zeros(0, np.int64)
        if len(own) >= WINDOW_BYTES + NEIGHBOURS:
            rank = ranks[entropy_levels(own)]
            # The place in the low bits makes the first of equally rare windows win.
            rarest = sliding_min((rank << 40) | np.arange(len(rank)), NEIGHBOURS)
            rarest = rarest[_whole(len(rarest), at, WINDOW_BYTES + NEIGHBOURS - 1)]
            rarest = rarest[rarest >> 40 <= LEVELS] & ((1 << 40) - 1)
            chosen = np.flatnonzero(np.bincount(rarest, minlength=1) >= LEAST_WINS)
        features = stretches.hashes(chosen, chosen + WINDOW_BYTES)
        rows = np.searchsorted(chosen, at)
        whole = stretches.hashes(at[:-1], at[1:])
        for i, (a, b) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)):
            own_features = features[a:b] if b > a else whole[i:i + 1]
            bits = np.zeros((-(-len(own_features) // FILTER_FEATURES), FILTER_BITS), bool)
            link = np.arange(len(own_features)) // FILTER_FEATURES
            for j in range(FEATURE_BITS):
                bits[link, (own_features >> np.uint64(11 * j)).astype(np.int64) % FILTER_BITS] = True
            out.append(bits)
    return out


def as_text(digest: np.ndarray) -> str:
    return base64.b64encode(np.packbits(digest).tobytes()).decode()


def likeness(x: np.ndarray, y: np.ndarray) -> float:
    """From 0 to 1: the bits that two digests share, beyond what chance gives.

    Each filter of the shorter chain counts with the best match in the other one."""
    if x.shape == y.shape and (x == y).all():
        return 1.0
    if len(x) > len(y) or len(x) == len(y) and x.sum() > y.sum():
        x, y = y, x
    a, b = x.sum(1)[:, None], y.sum(1)[None, :]
    shared = x.astype(np.float32) @ y.astype(np.float32).T
    chance = a * b / FILTER_BITS
    best = (shared - chance) / np.maximum(np.minimum(a, b) - chance, 1e-9)
    return float(np.clip(best, 0, 1).max(1).mean())
