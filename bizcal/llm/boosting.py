"""Boosted decision trees for small labelled tables, with thresholds set on held-out rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """A tree of depth two: a first test, one test per side and four leaf values."""

    tests: tuple[int, int, int]
    leaves: np.ndarray


class BoostedTrees(NamedTuple):
    """Tests are ``x[feature] > cut``; the sum of the trees' leaves is a log-odds."""

    feature: np.ndarray
    cut: np.ndarray
    trees: list[Split]

    def probability(self, x: np.ndarray) -> np.ndarray:
        passed = x[:, self.feature] > self.cut
        return 1 / (1 + np.exp(-sum((t.leaves[leaf_of(passed, t.tests)] for t in self.trees), np.zeros(len(x)))))


def leaf_of(passed: np.ndarray, tests: tuple[int, int, int]) -> np.ndarray:
    top, left, right = (passed[:, t] for t in tests)
    return 2 * top + np.where(top, right, left)


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 60, rate: float = 0.3, cuts: int = 12,
              ridge: float = 1.0) -> BoostedTrees:
    """Second-order gradient boosting of the log loss."""
    tests = [(f, c) for f in range(x.shape[1])
             for c in np.unique(np.quantile(x[:, f], np.linspace(0, 1, cuts, endpoint=False)))]
    feature, cut = np.array([t[0] for t in tests]), np.array([t[1] for t in tests])
    passed = x[:, feature] > cut
    score, trees = np.zeros(len(x)), []

    def best_test(g: np.ndarray, h: np.ndarray) -> int:
        g1, h1 = g @ passed, h @ passed
        return int(np.argmax(g1**2 / (h1 + ridge) + (g.sum() - g1)**2 / (h.sum() - h1 + ridge)))

    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        g, h = y - p, p * (1 - p)
        top = best_test(g, h)
        side = passed[:, top]
        chosen = (top, best_test(g * ~side, h * ~side), best_test(g * side, h * side))
        leaf = leaf_of(passed, chosen)
        leaves = rate * np.bincount(leaf, g, 4) / (np.bincount(leaf, h, 4) + ridge)
        trees.append(Split(chosen, leaves))
        score += leaves[leaf]
    return BoostedTrees(feature, cut, trees)


def threshold_for(probability: np.ndarray, y: np.ndarray, precision: float) -> float:
    """The lowest threshold that keeps at least ``precision`` of held-out picks right; above 1 if none does."""
    order = np.argsort(-probability, kind="stable")
    right = np.cumsum(y[order]) / np.arange(1, len(y) + 1)
    ends = np.append(np.diff(probability[order]) != 0, True)  # equal scores are picked together
    good = np.flatnonzero((right >= precision) & ends)
    return float(probability[order][good[-1]]) if len(good) else 2.0
