"""A small binary decision tree, fitted by Gini impurity to a table of examples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Node:
    """A leaf answers ``share``, the share of positive examples; others send rows on."""

    share: float
    feature: int = -1
    limit: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        out = np.full(len(rows), self.share)
        if self.low and self.high:
            above = rows[:, self.feature] > self.limit
            out[~above], out[above] = self.low.predict(rows[~above]), self.high.predict(rows[above])
        return out


def _impurity(labels: np.ndarray) -> float:
    return len(labels) * labels.mean() * (1 - labels.mean())


def fit(rows: np.ndarray, labels: np.ndarray, depth: int) -> Node:
    """Split where the impurity falls most, between neighbouring values, down to ``depth`` levels."""
    leaf, best = Node(float(labels.mean())), None
    if depth and 0 < labels.mean() < 1:
        for feature, values in enumerate(rows.T):
            levels = np.unique(values)
            for limit in (levels[1:] + levels[:-1]) / 2:
                above = values > limit
                cost = _impurity(labels[above]) + _impurity(labels[~above])
                if best is None or cost < best[0] - 1e-12:
                    best = cost, feature, limit
    if best is None or best[0] >= _impurity(labels) - 1e-12:
        return leaf
    _, feature, limit = best
    above = rows[:, feature] > limit
    return Node(leaf.share, feature, float(limit), fit(rows[~above], labels[~above], depth - 1),
                fit(rows[above], labels[above], depth - 1))
