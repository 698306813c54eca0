"""Gradient-boosted trees for binary classification, with monotonic constraints.

Trees are grown on histograms with Newton steps on the logistic loss. A split on a constrained
feature must order its child values according to the constraint, and their midpoint then bounds all
leaves in both subtrees. This makes every tree, and therefore the ensemble, monotone in that feature.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from viewtide.llm.training import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for training a forest."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    bins: int = 128
    l2: float = 1.0
    least_gain: float = 0.01


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored in flat node arrays.

    A row moves from a node to ``child``, or to ``child + 1`` if its ``feature`` is above the
    ``threshold``. A leaf is its own child and has an infinite threshold, so traversal takes
    ``depth`` branchless steps, vectorized over all rows and trees.
    """

    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1 for each row of features."""
        node = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[node], axis=1)
            node = self.child[node] + (feature_values > self.threshold[node])
        return self.bias + self.value[node].sum(axis=1)


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    middle: float


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a forest to ``labels`` in [0, 1]. With an empty training set, every margin is 0.

    The margin is non-decreasing in features with constraint 1 and non-increasing in those with -1.
    """
    bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    builder = _TreeBuilder(features, np.array(constraints), params, bias)
    roots = [
        builder.add_tree(labels) for _ in range(params.trees if len(features) else 0)
    ]
    nodes = np.array(builder.nodes).reshape(-1, 4)
    feature = nodes[:, 0].astype(np.intp)
    child = nodes[:, 2].astype(np.intp)
    roots = np.array(roots, np.intp)
    return Forest(feature, nodes[:, 1], child, nodes[:, 3], roots, params.depth, bias)


def _candidate_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Return split thresholds midway between adjacent values, at quantiles and in the widest gaps."""
    distinct = np.unique(values)
    gaps = np.diff(distinct)
    if len(distinct) > bins:
        quantiles = np.quantile(
            values, np.linspace(0, 1, bins * 3 // 4, endpoint=False)
        )
        quantile_idx = np.minimum(np.searchsorted(distinct, quantiles), len(gaps) - 1)
        split_idx = np.union1d(
            quantile_idx,
            np.argsort(-gaps, kind="stable")[: bins - len(quantile_idx) - 1],
        )
        return distinct[split_idx] + gaps[split_idx] / 2
    return distinct[:-1] + gaps / 2


class _TreeBuilder:
    """Builds trees into a single list of (feature, threshold, child, value) nodes."""

    def __init__(
        self,
        features: np.ndarray,
        constraints: np.ndarray,
        params: BoostingParams,
        bias: float,
    ):
        self.nodes: list[tuple | None] = []
        self._directions = constraints
        self._settings = params
        self._cuts = [
            _candidate_thresholds(column, params.bins) for column in features.T
        ]
        self._binned = [
            np.searchsorted(cuts, column)
            for cuts, column in zip(self._cuts, features.T)
        ]
        self._margins = np.full(len(features), bias)

    def add_tree(self, labels: np.ndarray) -> int:
        """Fit a tree to the residuals of the current ensemble and return its root index."""
        params = self._settings
        prob = sigmoid(self._margins)
        residual = labels - prob
        hessian = prob * (1 - prob)
        root = self._reserve(1)
        stack = [(root, np.arange(len(labels)), 0, -np.inf, np.inf)]
        while stack:
            node, row_idx, depth, low, high = stack.pop()
            node_stats = residual[row_idx], hessian[row_idx]
            split = (
                self._best_split(row_idx, *node_stats, low, high)
                if depth < params.depth
                else None
            )
            if split is None:
                value = (
                    params.learning_rate
                    * self._step(*map(np.sum, node_stats), low, high)[0]
                )
                self.nodes[node] = (0, np.inf, node, value)
                self._margins[row_idx] += value
                continue
            feature, last_left_bin, midpoint = split
            child = self._reserve(2)
            self.nodes[node] = (feature, self._cuts[feature][last_left_bin], child, 0.0)
            left_mask = self._binned[feature][row_idx] <= last_left_bin
            lower = (low, midpoint)
            upper = (midpoint, high)
            inherited = (low, high)
            left, right = [(inherited, inherited), (lower, upper), (upper, lower)][
                self._directions[feature]
            ]
            stack.append((child, row_idx[left_mask], depth + 1, *left))
            stack.append((child + 1, row_idx[~left_mask], depth + 1, *right))
        return root

    def _reserve(self, count: int) -> int:
        self.nodes += [None] * count
        return len(self.nodes) - count

    def _step(
        self, residual: np.ndarray, hessian: np.ndarray, low: float, high: float
    ) -> tuple:
        """Return the optimal leaf value within the bounds and the resulting loss reduction."""
        regularized_hessian = hessian + self._settings.l2
        value = np.clip(residual / regularized_hessian, low, high)
        return value, value * residual - value**2 * regularized_hessian / 2

    def _best_split(
        self,
        row_idx: np.ndarray,
        residual: np.ndarray,
        hessian: np.ndarray,
        low: float,
        high: float,
    ) -> _Split | None:
        bins = [column[row_idx] for column in self._binned]
        left_residual, left_hessian = (
            np.cumsum(
                [
                    np.bincount(bin_ids, weights, self._settings.bins)
                    for bin_ids in bins
                ],
                axis=1,
            )
            for weights in (residual, hessian)
        )
        total_residual = left_residual[:, -1:]
        total_hessian = left_hessian[:, -1:]
        left, left_gain = self._step(left_residual, left_hessian, low, high)
        right, gain = self._step(
            total_residual - left_residual, total_hessian - left_hessian, low, high
        )
        gain += left_gain - self._step(total_residual, total_hessian, low, high)[1]
        gain[self._directions[:, None] * (right - left) < 0] = 0
        best = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[best] <= self._settings.least_gain:
            return None
        return _Split(*best, (left[best] + right[best]) / 2)
