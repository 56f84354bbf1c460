"""Gradient-boosted binary classifier with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``min_weight`` is the minimum Hessian sum in a leaf."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.25
    bins: int = 64
    l2: float = 1.0
    min_weight: float = 0.5


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel node arrays.

    A row moves to ``left[node]``, or to ``left[node] + 1`` if its ``feature`` value exceeds the
    ``threshold``. Leaves point to themselves, so all rows and trees can be traversed together in
    ``depth`` vectorised steps.
    """

    base: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return logistic(self.base + self.value[nodes].sum(axis=1))


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit an ensemble by minimising logistic loss, with one tree per Newton step.

    ``constraints`` sets each feature's monotonicity: 1 for non-decreasing, -1 for non-increasing
    and 0 for unconstrained. With no training rows, the model always predicts 0.5.
    """
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.array(constraints), params)
    margins, roots = np.full(len(labels), base), []
    for _ in range(params.trees):
        probs = logistic(margins)
        roots.append(builder.grow(probs - labels, probs * (1 - probs), margins))
    return Forest(
        base, params.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


class _TreeBuilder:
    """Builds trees from histograms of binned features and appends their nodes to a shared list."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, params: BoostingParams
    ):
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self._directions = constraints
        self._boosting = params
        self._cuts = [_cut_points(column, params.bins) for column in features.T]
        self._bins = [np.searchsorted(*pair) for pair in zip(self._cuts, features.T)]

    def grow(
        self, gradients: np.ndarray, hessians: np.ndarray, margins: np.ndarray
    ) -> int:
        """Grow one tree, add its predictions to ``margins`` in place and return its root index."""
        params, root = self._boosting, len(self.nodes)
        self.nodes.append(None)
        stack = [(root, np.arange(len(margins)), 0, (-np.inf, np.inf))]
        while stack:
            node, rows, depth, bounds = stack.pop()
            grad, hess = gradients[rows], hessians[rows]
            split = depth < params.depth and self._best_split(rows, grad, hess, bounds)
            if not split:
                leaf_value, _ = self._step(grad.sum(), hess.sum(), bounds)
                self.nodes[node] = (0, np.inf, node, params.learning_rate * leaf_value)
                margins[rows] += params.learning_rate * leaf_value
                continue
            feature, split_bin, midpoint = split
            left = len(self.nodes)
            self.nodes += [None, None]
            self.nodes[node] = (feature, self._cuts[feature][split_bin], left, 0.0)
            # For a monotonic feature, bound both subtrees at the midpoint of the child values.
            halves = [(bounds[0], midpoint), (midpoint, bounds[1])]
            ranges = {0: [bounds, bounds], 1: halves, -1: halves[::-1]}[
                self._directions[feature]
            ]
            goes_left = self._bins[feature][rows] <= split_bin
            stack.append((left, rows[goes_left], depth + 1, ranges[0]))
            stack.append((left + 1, rows[~goes_left], depth + 1, ranges[1]))
        return root

    def _best_split(
        self, rows: np.ndarray, grad: np.ndarray, hess: np.ndarray, bounds: tuple
    ) -> tuple[int, int, float] | None:
        num_bins = self._boosting.bins
        binned = [column[rows] for column in self._bins]
        left_grad = np.cumsum(
            [np.bincount(column, grad, num_bins) for column in binned], axis=1
        )
        left_hess = np.cumsum(
            [np.bincount(column, hess, num_bins) for column in binned], axis=1
        )
        right_hess = hess.sum() - left_hess
        left_value, left_gain = self._step(left_grad, left_hess, bounds)
        right_value, right_gain = self._step(grad.sum() - left_grad, right_hess, bounds)
        gains = left_gain + right_gain - self._step(grad.sum(), hess.sum(), bounds)[1]
        gains[np.minimum(left_hess, right_hess) < self._boosting.min_weight] = 0
        gains[(right_value - left_value) * self._directions[:, None] < 0] = 0
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-9
            else None
        )

    def _step(self, grad: np.ndarray, hess: np.ndarray, bounds: tuple) -> tuple:
        """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
        regularised_hess = hess + self._boosting.l2
        leaf_value = np.clip(-grad / regularised_hess, *bounds)
        return leaf_value, -leaf_value * (grad + regularised_hess * leaf_value / 2)


def _cut_points(column: np.ndarray, bins: int) -> np.ndarray:
    """Return up to ``bins - 1`` thresholds, midway between quantiles and the next larger values."""
    ordered = np.sort(column)
    quantiles = (
        ordered[np.arange(1, bins) * len(column) // bins] if len(column) else ordered
    )
    upper_indices = np.unique(np.searchsorted(ordered, quantiles, "right"))
    upper_indices = upper_indices[upper_indices < len(column)]
    return (ordered[upper_indices - 1] + ordered[upper_indices]) / 2
