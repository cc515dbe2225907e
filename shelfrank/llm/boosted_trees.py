"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_N_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting."""

    n_trees: int = 60
    max_depth: int = 3
    learning_rate: float = 0.2
    min_leaf_rows: int = 3


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return a feature's candidate split thresholds: midpoints of adjacent values, at roughly even quantiles."""
    distinct = np.unique(values)
    if len(distinct) > _N_BINS:
        quantiles = np.quantile(values, np.arange(1, _N_BINS) / _N_BINS, method="lower")
        lower_indices = np.unique(
            np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
        )
        return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
    return (distinct[:-1] + distinct[1:]) / 2


class _TreeBuilder:
    """Grows trees on binned features and appends their nodes as (feature, threshold, left, right, value)."""

    def __init__(
        self,
        features: np.ndarray,
        directions: np.ndarray,
        settings: BoostingParams,
        prior: float,
    ):
        self.edges = [_bin_edges(column) for column in features.T]
        self.bins = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, features.T)
            ]
        )
        self.directions = directions
        self.settings = settings
        self.log_odds = np.full(len(features), prior)
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(self, labels: np.ndarray) -> int:
        """Take one Newton step on the logistic loss, and return the new tree's root index."""
        probabilities = _sigmoid(self.log_odds)
        grad_stats = np.stack(
            [
                labels - probabilities,
                probabilities * (1 - probabilities),
                np.ones(len(labels)),
            ]
        )
        return self._grow(
            np.arange(len(labels)), grad_stats, self.settings.max_depth, -np.inf, np.inf
        )

    def _grow(
        self,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        depth: int,
        low: float,
        high: float,
    ) -> int:
        """Append the subtree for ``rows``. Leaf values are clipped to [low, high] to enforce monotonicity."""

        def fit_leaf(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            value = np.clip(sums[0] / (sums[1] + _L2_PENALTY), low, high)
            return value, value * (2 * sums[0] - value * (sums[1] + _L2_PENALTY))

        node = len(self.nodes)
        totals = grad_stats.sum(axis=1)
        value, gain = fit_leaf(totals)
        self.nodes.append((0, np.inf, node, node, value * self.settings.learning_rate))
        if depth:
            bins = self.bins[:, rows]
            left = np.array(
                [
                    [np.bincount(column, stat, _N_BINS) for column in bins]
                    for stat in grad_stats
                ]
            ).cumsum(2)
            right = totals[:, None, None] - left
            (left_value, left_gain), (right_value, right_gain) = fit_leaf(
                left
            ), fit_leaf(right)
            is_valid_split = np.minimum(left[2], right[2]) >= max(
                self.settings.min_leaf_rows, 1
            )
            is_valid_split &= self.directions[:, None] * (right_value - left_value) >= 0
            gains = np.where(is_valid_split, left_gain + right_gain - gain, 0)
            feature, split_bin = best_split = np.unravel_index(
                gains.argmax(), gains.shape
            )
            if gains[best_split] > 1e-6:
                midpoint = (left_value[best_split] + right_value[best_split]) / 2
                direction = self.directions[feature]
                child_bounds = (
                    [(low, midpoint), (midpoint, high)][::direction]
                    if direction
                    else [(low, high)] * 2
                )
                sides = zip(
                    (bins[feature] <= split_bin, bins[feature] > split_bin),
                    child_bounds,
                )
                children = [
                    self._grow(rows[mask], grad_stats[:, mask], depth - 1, *bounds)
                    for mask, bounds in sides
                ]
                self.nodes[node] = (
                    feature,
                    self.edges[feature][split_bin],
                    *children,
                    0.0,
                )
                return node
        self.log_odds[rows] += self.nodes[node][-1]
        return node


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble in parallel node arrays. Leaves point to themselves, so all traversals have the same length."""

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        directions: Sequence[int],
        settings: BoostingParams = BoostingParams(),
    ) -> BoostedTrees:
        """Fit the ensemble to labels in [0, 1].

        ``directions`` sets each feature's monotonic constraint: 1 for non-decreasing and -1 for non-increasing.
        With no training rows, every predicted probability is 0.5.
        """
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        builder = _TreeBuilder(features, np.array(directions), settings, prior)
        roots = np.array([builder.add_tree(labels) for _ in range(settings.n_trees)])
        return cls(
            prior, settings.max_depth, roots, *map(np.array, zip(*builder.nodes))
        )

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return _sigmoid(self.prior + self.value[nodes].sum(axis=1))
