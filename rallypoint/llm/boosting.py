"""Gradient-boosted trees for two classes, kept as flat numpy node arrays.

Every tree is complete: node i has the children 2 i + 1 and 2 i + 2, so scoring a batch is
one indexing step per level and tree. A feature may be constrained to raise (1) or lower
(-1) the chance only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH, TREES, BINS, RATE, RIDGE, MIN_ROWS = 4, 80, 64, 0.15, 1.0, 10


class Trees(NamedTuple):
    """Split features and thresholds (tree, node), leaf values (tree, leaf), and the first guess."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """The chance of the positive class for each row of features."""
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, positive: np.ndarray, direction: list[int]) -> Trees:
    """Trees fitted on rows of features; with one class or no rows, a constant."""
    n, width = rows.shape
    share = positive.mean() if n else 1.0
    start = float(np.log((share * n + 1) / ((1 - share) * n + 1))) if n else 10.0
    inner = (1 << DEPTH) - 1
    if not 0 < share < 1:
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(width)]
    binned = np.column_stack([np.searchsorted(edges[f], rows[:, f], "left") for f in range(width)])
    total = np.full(n, start)
    trees = []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        tree, node = _grow(binned, edges, chance - positive, chance * (1 - chance), direction)
        trees.append(tree)
        total += tree[2][node]
    return Trees(*(np.array([t[i] for t in trees]) for i in range(3)), start)


def _grow(binned: np.ndarray, edges: list[np.ndarray], slope: np.ndarray, bend: np.ndarray, direction: list[int]) -> tuple:
    """One tree, and the leaf of each row."""
    inner = (1 << DEPTH) - 1
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
    node = np.zeros(len(binned), np.int64)
    for level in range(DEPTH):
        first, count = (1 << level) - 1, 1 << level
        best = np.full(count, 1e-9)
        split = np.full(count, BINS)
        middle = np.zeros(count)
        for f, sign in enumerate(direction):
            cell = (node - first) * BINS + binned[:, f]
            g, h, c = (np.bincount(cell, w, count * BINS).reshape(count, BINS).cumsum(1) for w in (slope, bend, np.ones(len(node))))
            left, right = _value(g, h), _value(g[:, -1:] - g, h[:, -1:] - h)
            bounds = low[first : first + count, None], high[first : first + count, None]
            left, right = np.clip(left, *bounds), np.clip(right, *bounds)
            gain = _gain(g, h, left) + _gain(g[:, -1:] - g, h[:, -1:] - h, right)
            gain -= _gain(g[:, -1:], h[:, -1:], np.clip(_value(g[:, -1:], h[:, -1:]), *bounds))
            gain[(c < MIN_ROWS) | (c[:, -1:] - c < MIN_ROWS) | (sign * (right - left) < 0)] = -1
            gain[:, len(edges[f]) :] = -1
            at = gain.argmax(1)
            better = gain[np.arange(count), at] > best
            best[better] = gain[np.arange(count), at][better]
            feature[first : first + count][better] = f
            split[better] = at[better]
            middle[better] = ((left + right) / 2)[np.arange(count), at][better]
        for i in range(count):
            here, children = first + i, (2 * (first + i) + 1, 2 * (first + i) + 2)
            for child in children:
                low[child], high[child] = low[here], high[here]
            if split[i] < BINS:
                f = feature[here]
                threshold[here] = edges[f][split[i]]
                if direction[f]:
                    rising, falling = children if direction[f] > 0 else children[::-1]
                    high[rising] = low[falling] = middle[i]
        node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > split[node - first])
    leaf = node - inner
    g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, bend))
    return (feature, threshold, RATE * np.clip(_value(g, h), low[inner:], high[inner:])), leaf


def _value(slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
    return -slope / (bend + RIDGE)


def _gain(slope: np.ndarray, bend: np.ndarray, value: np.ndarray) -> np.ndarray:
    return -(slope * value + (bend + RIDGE) * value**2 / 2)
