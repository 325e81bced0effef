"""Small gradient-boosted trees for yes-or-no labels, trained on bounded samples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    base: float
    depth: int
    #: Per tree, its nodes in level order: the feature and threshold to split at; then the values of its leaves.
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            total += leaves[node - len(features)]
        return total


def train(rows: np.ndarray, labels: np.ndarray, *, trees: int = 40, depth: int = 4, rate: float = 0.3) -> BoostedTrees:
    """Fit log odds of ``labels`` (0 or 1): each tree takes second-order steps on what the earlier ones left."""
    cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(cut, column) for cut, column in zip(cuts, rows.T)], axis=1)
    width, inner = rows.shape[1], 2**depth - 1
    total = np.zeros(len(rows))
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * width + np.arange(width)) * BINS + binned
            shape = (count, width, BINS)
            slopes, bends = (
                np.bincount(cell.ravel(), np.repeat(w, width), count * width * BINS).reshape(shape).cumsum(axis=2)
                for w in (slope, bend)
            )
            left, right = slopes[:, :, :-1], slopes[:, :, -1:] - slopes[:, :, :-1]
            gain = left**2 / (bends[:, :, :-1] + 1) + right**2 / (bends[:, :, -1:] - bends[:, :, :-1] + 1)
            best = gain.reshape(count, -1).argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            features[tree, first : first + count] = feature
            thresholds[tree, first : first + count] = cuts[feature, cut]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[tree, node]] > thresholds[tree, node])
        leaf = node - inner
        leaves[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        total += leaves[tree, leaf]
    return BoostedTrees(0.0, depth, features, thresholds, leaves)
