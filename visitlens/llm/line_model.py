"""A linear-chain conditional random field over the lines of a text."""

from __future__ import annotations

import numpy as np

from visitlens.llm.hashing import SPACE_SEPARATORS, WordTable

_WORDS = WordTable(SPACE_SEPARATORS, fold_case=False)


def _table(test) -> np.ndarray:
    return np.array([bool(test(i)) for i in range(256)])


_CLASSES = {
    "upper": _table(lambda b: 65 <= b <= 90),
    "letter": _table(lambda b: 97 <= b <= 122 or 65 <= b <= 90 or b >= 128),
    "digit": _table(lambda b: 48 <= b <= 57),
    "sentence mark": _table(lambda b: chr(b) in ".,;:?'\"-()" if b < 128 else False),
    "other mark": _table(lambda b: 33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:?'\"-()"),
}
#: Of each line: shares of byte classes; mean word length; shares of words that repeat the last one or
#: the one before; length; one word only.  Then the same of the line before and behind, and a constant.
LINE_FEATURES = len(_CLASSES) + 5
FEATURES = 3 * LINE_FEATURES + 1


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of each line, and for each text the number of lines before it.

    Lines without words are left out; a text without any has one line whose features are all 0."""
    own = np.append(data, np.uint8(10))
    starts, ends, rows = _WORDS.split(data, offsets)
    breaks = np.concatenate(([0], np.cumsum(own == 10)))
    first = np.ones(len(starts), bool)
    first[1:] = breaks[starts[1:]] != breaks[starts[:-1]]
    first[rows[rows < len(starts)]] = True
    line = np.flatnonzero(first)
    count = np.diff(np.append(line, len(starts)))
    begin, end = starts[line], ends[line + count - 1] if len(line) else line
    size = np.maximum(1, end - begin)
    columns = []
    for members in _CLASSES.values():
        sums = np.concatenate(([0], np.cumsum(members[own])))
        columns.append((sums[end] - sums[begin]) / size)
    columns.append(np.minimum(size / np.maximum(1, count), 30) / 10)
    words = _WORDS.hashes(data, starts)
    for back in (1, 2):
        again = np.zeros(len(words) + 1, np.int64)
        again[1 + back:] = np.cumsum(words[back:] == words[:-back])
        past = line + count
        low = np.minimum(line + back, past)
        columns.append((again[past] - again[low]) / np.maximum(1, count))
    columns += [np.log1p(size) / 5, (count == 1).astype(float)]
    lines = np.searchsorted(line, rows)
    empty = np.diff(lines) == 0
    # One line without features stands for each empty text.
    where = lines[:-1][empty]
    features = np.insert(np.stack(columns, 1), where, 0.0, axis=0)
    size = np.insert(size, where, 1) if len(where) else size
    lines = lines + np.concatenate(([0], np.cumsum(empty)))
    before, behind = np.zeros_like(features), np.zeros_like(features)
    before[1:], behind[:-1] = features[:-1], features[1:]
    before[lines[:-1]] = 0
    behind[lines[1:] - 1] = 0
    return np.hstack((features, before, behind, np.ones((len(features), 1)))), size.astype(float), lines


def marginals(scores: np.ndarray, transitions: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each line is in each of two states, and the expected number of each transition, over all texts.

    The forward and backward passes take one step of all texts at once, the longest first."""
    lengths = np.diff(lines)
    order = np.argsort(-lengths, kind="stable")
    begin, length = lines[:-1][order], lengths[order]
    own = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(transitions)
    forward, backward = np.empty_like(own), np.ones_like(own)
    steps = int(length[0]) if len(length) else 0
    live = np.searchsorted(-length, -np.arange(steps), "left")
    for t in range(steps):
        at = begin[:live[t]] + t
        now = own[at] * (forward[at - 1] @ step if t else 1)
        forward[at] = now / now.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(steps - 1, 0, -1):
        at = begin[:live[t]] + t
        later = own[at] * backward[at]
        now = later @ step.T
        backward[at - 1] = now / now.sum(1, keepdims=True)
        joint = forward[at - 1][:, :, None] * step[None] * later[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
    both = forward * backward
    return both / both.sum(1, keepdims=True), pairs


class LineModel:
    """States 0 (bad) and 1 (good) of lines; weights by gradient steps on the likelihood of labelled texts."""

    def __init__(self):
        self.weights, self.transitions = np.zeros(FEATURES), np.zeros((2, 2))
        #: From the good part of a text to how likely the text is labelled good.
        self.slope, self.offset = 0.0, 0.0

    def _scores(self, features: np.ndarray) -> np.ndarray:
        good = features @ self.weights
        return np.stack((np.zeros_like(good), good), 1)

    def fit(self, features: np.ndarray, sizes: np.ndarray, lines: np.ndarray, labels: np.ndarray, steps: int = 200) -> LineModel:
        """At first every line takes its text's label; then, in bad texts, lines that look good count as good,
        as long as a bad one is left."""
        text = np.repeat(np.arange(len(labels)), np.diff(lines))
        state = labels[text]
        self._climb(features, lines, state, steps)
        good = marginals(self._scores(features), np.zeros((2, 2)), lines)[0][:, 1]
        worst = np.full(len(labels), 1.0)
        np.minimum.at(worst, text, good)
        looks_good = (good > 0.5) & (worst[text] <= 0.5)
        self._climb(features, lines, np.maximum(state, looks_good), steps)
        part = self.good_part(features, sizes, lines)
        inputs = np.stack((part, np.ones_like(part)), 1)
        curve = np.zeros(2)
        for _ in range(25):
            likely = 1 / (1 + np.exp(-inputs @ curve))
            bend = (inputs * (likely * (1 - likely))[:, None]).T @ inputs + 0.01 * np.eye(2)
            curve += np.linalg.solve(bend, inputs.T @ (labels - likely) - 0.01 * curve)
        self.slope, self.offset = curve
        return self

    def _climb(self, features: np.ndarray, lines: np.ndarray, state: np.ndarray, steps: int, rate: float = 0.1,
               penalty: float = 1e-4) -> LineModel:
        texts = max(1, len(lines) - 1)
        observed = features.T @ state
        inner = np.ones(len(state), bool)
        inner[lines[:-1]] = False
        at = np.flatnonzero(inner)
        pairs = np.bincount(2 * state[at - 1] + state[at], minlength=4).reshape(2, 2)
        moments = [np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)]
        for n in range(1, steps + 1):
            likely, expected = marginals(self._scores(features), self.transitions, lines)
            gradient = np.concatenate((observed - features.T @ likely[:, 1], (pairs - expected).ravel())) / texts
            gradient -= penalty * np.concatenate((self.weights, self.transitions.ravel()))
            moments[0] = 0.9 * moments[0] + 0.1 * gradient
            moments[1] = 0.999 * moments[1] + 0.001 * gradient ** 2
            move = rate * moments[0] / (1 - 0.9 ** n) / (np.sqrt(moments[1] / (1 - 0.999 ** n)) + 1e-8)
            self.weights += move[:FEATURES]
            self.transitions += move[FEATURES:].reshape(2, 2)
        return self

    def good_part(self, features: np.ndarray, sizes: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """The part of each text that stands in good lines, each counted as far as it is likely to be good."""
        if len(lines) < 2:
            return np.zeros(0)
        likely, _ = marginals(self._scores(features), self.transitions, lines)
        return np.add.reduceat(likely[:, 1] * sizes, lines[:-1]) / np.add.reduceat(sizes, lines[:-1])

    def text_scores(self, features: np.ndarray, sizes: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        return 1 / (1 + np.exp(-self.slope * self.good_part(features, sizes, lines) - self.offset))
