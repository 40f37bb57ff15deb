"""Gradient-boosted trees for a yes-or-no label, built for fast scoring inside a task.

The trees are oblivious: all nodes of a level ask the same question, so a row's leaf is a few
comparisons of whole columns (Prokhorenkova et al., "CatBoost", 2018).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lendcart.llm.ftrl import sigmoid

N_BINS = 32


@dataclass(frozen=True)
class BoostingConfig:
    """``trees`` Newton steps of size ``rate``. A tree's questions are chosen on about
    ``rows_per_tree`` rows, drawn by the size of their error; its leaves are fitted on all.
    """

    trees: int = 120
    depth: int = 6
    rate: float = 0.3
    l2: float = 3.0
    rows_per_tree: int = 3000
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """For each tree: the feature and threshold of each level, and the value of each leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Score an array with one row per feature."""
        total = np.zeros(columns.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            total += leaves.take(_get_leaf_indices(columns, features, thresholds))
        return total


def fit_trees(
    columns: np.ndarray, labels: np.ndarray, boosting: BoostingConfig
) -> BoostedTrees:
    """Minimize the log loss of ``labels``, given an array with one row per feature."""
    shares = np.linspace(0, 1, N_BINS)[:-1]
    edges = np.array([np.quantile(row, shares, method="lower") for row in columns])
    binned = np.array(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(edges, columns)]
    )
    random = np.random.default_rng(boosting.seed)
    margins = np.zeros(len(labels))
    trees = []
    for _ in range(boosting.trees):
        chances = sigmoid(margins)
        slopes = np.stack((chances - labels, chances * (1 - chances)))
        error = np.abs(slopes[0]) + 1e-9
        drawn_with = np.minimum(boosting.rows_per_tree * error / error.sum(), 1)
        rows = np.flatnonzero(random.random(len(labels)) < drawn_with)
        offered = random.permutation(len(columns))[: -(-len(columns) // 2)]
        chosen, bins = _find_best_splits(
            binned[np.ix_(offered, rows)], slopes[:, rows] / drawn_with[rows], boosting
        )
        features = offered[chosen]
        thresholds = edges[offered[chosen], bins]
        leaf = _get_leaf_indices(columns, features, thresholds)
        gradient, curvature = (
            np.bincount(leaf, slope, 1 << boosting.depth) for slope in slopes
        )
        leaves = -boosting.rate * gradient / (curvature + boosting.l2)
        margins += leaves[leaf]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(*map(np.array, zip(*trees)))


def _find_best_splits(
    binned: np.ndarray, slopes: np.ndarray, boosting: BoostingConfig
) -> np.ndarray:
    """Level by level, the feature and bin whose split of all leaves lowers the loss most."""
    leaf = np.zeros(binned.shape[1], np.intp)
    asked = []
    repeated = np.tile(slopes, len(binned))
    for level in range(boosting.depth):
        shape = (len(binned), 1 << level, N_BINS)
        cells = ((np.arange(len(binned))[:, None] << level) + leaf) * N_BINS + binned
        sums = [np.bincount(cells.ravel(), slope, np.prod(shape)) for slope in repeated]
        left = np.reshape(sums, (2, *shape)).cumsum(axis=-1)
        sides = (left, left[..., -1:] - left)
        gain = sum(
            gradient**2 / (curvature + boosting.l2) for gradient, curvature in sides
        )
        feature, edge = divmod(gain.sum(axis=1)[:, :-1].argmax(), N_BINS - 1)
        leaf = 2 * leaf + (binned[feature] > edge)
        asked.append((feature, edge))
    return np.transpose(asked)


def _get_leaf_indices(
    columns: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    answers = columns[features] > thresholds[:, None]
    bits = (1 << np.arange(len(features), dtype=np.uint16))[:, None]
    return (answers * bits).sum(axis=0, dtype=np.uint16)
