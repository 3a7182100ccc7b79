"""Gradient-boosted decision trees on binned features, trained and applied in NumPy.

Trees are complete to a fixed depth and stored as flat arrays (split feature, threshold, leaf value), so a batch of
rows walks down every tree with array indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``features`` and ``thresholds`` are (trees, inner nodes), ``leaves`` is (trees, leaves), in heap order."""

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        inner = self.features.shape[1]
        depth = inner.bit_length()
        rows, trees = np.arange(len(x))[:, None], np.arange(len(self.features))[None, :]
        node = np.zeros((len(x), len(self.features)), np.int64)
        for _ in range(depth):
            node = 2 * node + 1 + (x[rows, self.features[trees, node]] > self.thresholds[trees, node])
        return 1 / (1 + np.exp(-(self.bias + self.leaves[trees, node - inner].sum(axis=1))))


def train(
    x: np.ndarray, y: np.ndarray, trees: int = 100, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 1.0
) -> BoostedTrees:
    """Fits logistic loss; splits are chosen from per-node histograms of gradients over quantile bins."""
    rows, width = x.shape
    inner = 2**depth - 1
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    share = (y.sum() + 0.5) / (rows + 1)
    bias = float(np.log(share / (1 - share)))
    if rows == 0 or y.min() == y.max():
        return BoostedTrees(bias, features, thresholds, leaves)
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(width)], axis=1)
    margin = np.full(rows, bias)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(rows, np.int64)
        for level in range(depth):
            nodes = 2**level
            cell = (((node * width)[:, None] + np.arange(width)) * bins + binned).ravel()
            shape = (nodes, width, bins)
            g = np.bincount(cell, np.repeat(gradient, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
            h = np.bincount(cell, np.repeat(curvature, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[:, :, -1] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            feature, cut = best // bins, best % bins
            useful = gain.reshape(nodes, -1).max(axis=1) > 1e-6
            at = np.arange(nodes) + nodes - 1
            features[tree, at] = feature
            thresholds[tree, at] = np.where(useful, cuts[np.minimum(cut, bins - 2), feature], np.inf)
            right = useful[node] & (binned[np.arange(rows), feature[node]] > cut[node])
            node = 2 * node + right
        weight = np.bincount(node, gradient, inner + 1) / (np.bincount(node, curvature, inner + 1) + ridge)
        leaves[tree] = rate * weight
        margin += leaves[tree, node]
    return BoostedTrees(bias, features, thresholds, leaves)
