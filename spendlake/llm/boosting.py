"""Gradient-boosted trees for a yes-or-no question over small whole-number features."""

from typing import NamedTuple

import numpy as np

ROUNDS = 40
DEPTH = 4
RATE = 0.3
LEVELS = 16  # features run from 0 to LEVELS - 1


class Trees(NamedTuple):
    """Complete binary trees: a node's feature and threshold, a leaf's value."""

    features: np.ndarray  # (trees, inner nodes)
    thresholds: np.ndarray
    values: np.ndarray  # (trees, leaves)
    base: float

    def log_odds(self, table: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(table), self.base), np.arange(len(table))
        depth = self.values.shape[1].bit_length() - 1
        for feature, threshold, value in zip(self.features, self.thresholds, self.values):
            at = np.zeros(len(table), np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (table[rows, feature[at]] > threshold[at])
            total += value[at - (len(value) - 1)]
        return total


def boost(table: np.ndarray, answers: np.ndarray) -> Trees:
    """Trees fitted to `answers` (0 or 1) by Newton steps on the log loss."""
    n, columns = table.shape
    rate = float(np.clip(answers.mean() if n else 0.5, 0.01, 0.99))
    base = float(np.log(rate / (1 - rate)))
    total, inner = np.full(n, base), 2**DEPTH - 1
    features, thresholds, values = [], [], []
    for _ in range(ROUNDS if n else 0):
        expected = 1 / (1 + np.exp(-total))
        slope, curve = answers - expected, expected * (1 - expected)
        feature, threshold, at = np.zeros(inner, np.int64), np.full(inner, LEVELS), np.zeros(n, np.int64)
        for level in range(DEPTH):
            width, first = 2**level, 2**level - 1
            best = np.full(width, 1e-6)
            for column in range(columns):
                cell = (at - first) * LEVELS + table[:, column]
                g, h = (np.bincount(cell, w, width * LEVELS).reshape(width, LEVELS).cumsum(1) for w in (slope, curve))
                score = lambda a, b: a * a / (b + 1)
                gain = score(g, h) + score(g[:, -1:] - g, h[:, -1:] - h) - score(g[:, -1:], h[:, -1:])
                cut = gain.argmax(1)
                gained = gain[np.arange(width), cut]
                better = gained > best
                best[better] = gained[better]
                feature[first : first + width][better] = column
                threshold[first : first + width][better] = cut[better]
            at = 2 * at + 1 + (table[np.arange(n), feature[at]] > threshold[at])
        leaf = at - inner
        value = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        total += value[leaf]
        features.append(feature)
        thresholds.append(threshold)
        values.append(value)
    shape = (-1, inner)
    return Trees(np.array(features, np.int64).reshape(shape), np.array(thresholds, np.int64).reshape(shape), np.array(values, float).reshape(-1, inner + 1), base)
