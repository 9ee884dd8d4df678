"""Gradient-boosted decision trees for a small table of numeric features."""

from __future__ import annotations

import numpy as np

DEPTH, ROUNDS, RATE, SHRINK, BINS = 3, 60, 0.2, 1.0, 32


class BoostedTrees:
    """Logistic boosting with balanced trees of depth three over binned features."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
        rate = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base, self.trees = float(np.log(rate / (1 - rate))), []
        score = np.full(len(y), self.base)
        for _ in range(ROUNDS):
            p = 1 / (1 + np.exp(-score))
            gradient, weight = y - p, np.maximum(p * (1 - p), 1e-6)
            node, splits = np.zeros(len(y), np.int64), []
            for level in range(DEPTH):
                chosen = self._split(binned, node, gradient, weight, 1 << level, cuts)
                feature, limit = chosen[:, 0].astype(int), chosen[:, 1]
                node = 2 * node + (x[np.arange(len(x)), feature[node]] > limit[node])
                splits.append((feature, limit))
            leaf = RATE * (np.bincount(node, gradient, 1 << DEPTH) / (np.bincount(node, weight, 1 << DEPTH) + SHRINK))
            score += leaf[node]
            self.trees.append((splits, leaf))

    @staticmethod
    def _split(binned, node, gradient, weight, n_nodes, cuts) -> np.ndarray:
        """Feature and limit of the best split of each node; an infinite limit leaves it whole."""
        best, out = np.full(n_nodes, 1e-9), np.zeros((n_nodes, 2))
        out[:, 1] = np.inf
        for feature, cut in enumerate(cuts):
            cell = node * (BINS + 1) + binned[:, feature]
            g, h = (np.bincount(cell, v, n_nodes * (BINS + 1)).reshape(n_nodes, -1).cumsum(axis=1) for v in (gradient, weight))
            total_g, total_h = g[:, -1:], h[:, -1:]
            gain = (g ** 2 / (h + SHRINK) + (total_g - g) ** 2 / (total_h - h + SHRINK) - total_g ** 2 / (total_h + SHRINK))
            gain = gain[:, :len(cut)]
            if gain.shape[1]:
                at = gain.argmax(axis=1)
                top = gain[np.arange(n_nodes), at]
                better = top > best
                best[better] = top[better]
                out[better] = np.stack([np.full(n_nodes, feature), cut[at]], axis=1)[better]
        return out

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class."""
        score, rows = np.full(len(x), self.base), np.arange(len(x))
        for splits, leaf in self.trees:
            node = np.zeros(len(x), np.int64)
            for feature, limit in splits:
                node = 2 * node + (x[rows, feature[node]] > limit[node])
            score += leaf[node]
        return 1 / (1 + np.exp(-score))
