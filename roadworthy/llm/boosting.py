"""Small gradient-boosted trees and isotonic calibration in numpy, for models of a few dense features."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Logistic boosting of trees of fixed depth over quantile bins of each feature."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.2):
        self.trees, self.depth, self.rate = trees, depth, rate
        self.bounds: list[np.ndarray] = []
        self.splits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.start = 0.0

    def binned(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(b, x, "right") for b, x in zip(self.bounds, features.T)], 1)

    def fit(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        self.bounds = [np.unique(np.quantile(x, np.linspace(0, 1, BINS)[1:])) for x in features.T]
        bins, width = self.binned(features), BINS + 1
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        total = np.full(len(labels), self.start)
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-total))
            gradient, curve = labels - chance, chance * (1 - chance)
            node = np.zeros(len(labels), "i8")
            feature_of, bin_of = np.zeros(2**self.depth - 1, "i8"), np.full(2**self.depth - 1, width)
            for level in range(self.depth):
                nodes, first = 2**level, 2**level - 1
                best = np.full(nodes, 1e-6)
                for f in range(bins.shape[1]):
                    cell = node * width + bins[:, f]
                    g, h = (np.bincount(cell, v, nodes * width).reshape(nodes, width).cumsum(1) for v in (gradient, curve))
                    fit = lambda a, b: a * a / (b + 1)
                    gain = fit(g, h) + fit(g[:, -1:] - g, h[:, -1:] - h) - fit(g[:, -1:], h[:, -1:])
                    at = gain[:, :-1].argmax(1)
                    better = gain[np.arange(nodes), at] > best
                    best = np.where(better, gain[np.arange(nodes), at], best)
                    feature_of[first : first + nodes][better] = f
                    bin_of[first : first + nodes][better] = at[better]
                own = first + node
                node = 2 * node + (bins[np.arange(len(bins)), feature_of[own]] > bin_of[own])
            leaves = 2**self.depth
            values = self.rate * np.bincount(node, gradient, leaves) / (np.bincount(node, curve, leaves) + 1)
            self.splits.append((feature_of, bin_of, values))
            total += values[node]
        return self

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of label 1."""
        bins, rows = self.binned(features), np.arange(len(features))
        total = np.full(len(features), self.start)
        for feature_of, bin_of, values in self.splits:
            node = np.zeros(len(features), "i8")
            for level in range(self.depth):
                own = 2**level - 1 + node
                node = 2 * node + (bins[rows, feature_of[own]] > bin_of[own])
            total += values[node]
        return total


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to the labels: each step's mean score and its value."""
    order = np.argsort(scores, kind="stable")
    steps: list[list[float]] = []  # weight, weighted labels, weighted scores
    for s, y, w in zip(scores[order].tolist(), labels[order].tolist(), weights[order].tolist()):
        steps.append([w, w * y, w * s])
        while len(steps) > 1 and steps[-2][1] * steps[-1][0] >= steps[-1][1] * steps[-2][0]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    table = np.array(steps)
    return table[:, 2] / table[:, 0], table[:, 1] / table[:, 0]
