"""Nearest codebook entries of integer vector parts, found again after some entries moved."""

from __future__ import annotations

import numpy as np

#: Up to this size of a component, sums of squares over 1,024 components are exact in doubles.
EXACT_IN_DOUBLES = 1 << 20


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer rows from integer entries."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    number = np.float64 if largest < EXACT_IN_DOUBLES and parts.shape[1] <= 1024 else np.int64
    x, y = parts.astype(number), entries.astype(number)
    return ((x * x).sum(1)[:, None] - 2 * (x @ y.T) + (y * y).sum(1)[None, :]).astype(np.int64)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the lower index on a tie, and its distance."""
    far = distances(parts, entries)
    best = far.argmin(1)
    return best, far[np.arange(len(parts)), best]


def nearest_again(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, last: np.ndarray, distance: np.ndarray
                  ) -> tuple[np.ndarray, np.ndarray]:
    """As ``nearest``, from the result for the entries before some ``moved``.

    While a part's own entry stays, so does its distance, and every other entry that stayed is still
    no nearer.  So only the moved entries can win.  Parts whose entry moved compare all entries."""
    best, least = last.copy(), distance.copy()
    lost = moved[last]
    best[lost], least[lost] = nearest(parts[lost], entries)
    active, kept = np.flatnonzero(moved), np.flatnonzero(~lost)
    if len(active) and len(kept):
        index, near = nearest(parts[kept], entries[active])
        index = active[index]
        wins = (near < least[kept]) | ((near == least[kept]) & (index < best[kept]))
        best[kept[wins]], least[kept[wins]] = index[wins], near[wins]
    return best, least
