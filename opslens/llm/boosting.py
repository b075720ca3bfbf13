"""Gradient-boosted trees for small training tables, with numpy."""

from __future__ import annotations

import numpy as np

DEPTH = 3


class Trees:
    """Boosted regression trees for a 0/1 label; each is a full tree of DEPTH levels."""

    def __init__(self, rounds: int = 60, rate: float = 0.3, least: float = 1.0):
        self.rounds, self.rate, self.least = rounds, rate, least
        self.start, self.trees = 0.0, []

    def _split(self, table: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[int, float]:
        """The feature and threshold that lower the loss most; infinity keeps all rows on the left."""
        best, answer = 1e-9, (0, np.inf)
        total = slope.sum()**2 / (bend.sum() + self.least)
        for feature in range(table.shape[1]):
            order = np.argsort(table[:, feature], kind="stable")
            values = table[order, feature]
            left, left_bend = np.cumsum(slope[order])[:-1], np.cumsum(bend[order])[:-1]
            gain = (left**2 / (left_bend + self.least) - total
                    + (slope.sum() - left)**2 / (bend.sum() - left_bend + self.least))
            gain[values[1:] == values[:-1]] = 0
            if len(gain) and gain.max() > best:
                at = int(gain.argmax())
                best, answer = gain[at], (feature, (values[at] + values[at + 1]) / 2)
        return answer

    def fit(self, table: np.ndarray, labels: np.ndarray) -> "Trees":
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.start = float(np.log(share / (1 - share)))
        sums = np.full(len(labels), self.start)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-sums))
            slope, bend = labels - chance, chance * (1 - chance)
            splits, node = [], np.zeros(len(labels), int)
            for level in range(DEPTH):
                for number in range(2**level):
                    own = node == number
                    splits.append(self._split(table[own], slope[own], bend[own]))
                node = 2 * node + self._right(table, splits[-2**level:], node)
            leaves = self.rate * (np.bincount(node, slope, 2**DEPTH) / (np.bincount(node, bend, 2**DEPTH) + self.least))
            self.trees.append((splits, leaves))
            sums += leaves[node]
        return self

    @staticmethod
    def _right(table: np.ndarray, splits: list[tuple[int, float]], node: np.ndarray) -> np.ndarray:
        features, limits = (np.array(x) for x in zip(*splits))
        return (table[np.arange(len(table)), features[node]] > limits[node]).astype(int)

    def predict(self, table: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        sums = np.full(len(table), self.start)
        for splits, leaves in self.trees:
            node = np.zeros(len(table), int)
            for level in range(DEPTH):
                node = 2 * node + self._right(table, splits[2**level - 1:2**(level + 1) - 1], node)
            sums += leaves[node]
        return 1 / (1 + np.exp(-sums))
