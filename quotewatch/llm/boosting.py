"""Gradient-boosted trees for binary classification, stored as flat node arrays for NumPy scoring on executors.

Trees are grown on quantile histograms with second-order gains (Chen and Guestrin, 2016). Spark computes the
features; training uses only a bounded labelled sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quotewatch.detectors.arrays import row_blocks

SCORING_BLOCK_ROWS = 512


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    Attributes:
        n_trees: Number of boosting rounds, each adding one tree.
        depth: Maximum tree depth.
        learning_rate: Shrinkage factor applied to each tree's output.
        l2: L2 regularisation strength on leaf values.
        min_leaf_weight: Minimum sum of Hessians in a leaf.
        min_gain: Loss reduction that a split must exceed; prevents overfitting to noisy labels.
        n_bins: Maximum number of histogram bins per feature.
    """

    n_trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_weight: float = 0.5
    min_gain: float = 1.0
    n_bins: int = 64


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with its nodes stored as parallel arrays.

    A row moves from a node to ``left``, or to ``left + 1`` if its ``feature`` exceeds ``threshold``.
    Leaves point to themselves, so traversal is vectorised as ``depth`` steps over all rows and trees.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row of a feature matrix."""
        scores = np.empty(len(features))
        for block in row_blocks(len(features), SCORING_BLOCK_ROWS):
            rows = np.ascontiguousarray(features[block])
            flat_values = rows.ravel()
            row_offsets = rows.shape[1] * np.arange(len(rows))[:, None]
            nodes = np.tile(self.roots, (len(rows), 1))
            for _ in range(self.depth):
                nodes = self.left[nodes] + (
                    flat_values[row_offsets + self.feature[nodes]]
                    > self.threshold[nodes]
                )
            scores[block] = self.bias + self.value[nodes].sum(axis=1)
        return scores


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams = BoostingParams(),
    monotone_constraints: Sequence[int] | None = None,
) -> BoostedTrees:
    """Fit boosted trees to 0/1 ``labels``. With no training rows, the model predicts a probability of 0.5.

    ``monotone_constraints`` has one entry per feature: 1 for a non-decreasing score, -1 for non-increasing,
    and 0 for unconstrained.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(
        features, params, np.array(monotone_constraints or [0] * features.shape[1])
    )
    scores, roots = np.full(len(labels), bias), []
    for _ in range(params.n_trees):
        probs = sigmoid(scores)
        roots.append(len(builder.nodes))
        scores += builder.grow(np.stack([probs - labels, probs * (1 - probs)]))
    return BoostedTrees(
        bias, params.depth, np.array(roots), *map(np.array, zip(*builder.nodes))
    )


class _TreeBuilder:
    """Builds trees on binned features, storing them in one list of (feature, threshold, left, value) nodes."""

    def __init__(
        self,
        features: np.ndarray,
        params: BoostingParams,
        monotone_constraints: np.ndarray,
    ):
        self.boosting = params
        self.directions = monotone_constraints
        self.cuts = [_compute_bin_edges(values, params.n_bins) for values in features.T]
        bins = np.column_stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.cuts, features.T)
            ]
        )
        self.cells = bins + params.n_bins * np.arange(len(self.cuts))
        self.is_cut = (
            np.arange(params.n_bins)
            < np.array([len(edges) for edges in self.cuts])[:, None]
        )
        self.nodes: list[tuple[int, float, int, float] | None] = []

    def grow(self, grad_hess: np.ndarray) -> np.ndarray:
        """Add a tree fitted to the loss gradients and Hessians, and return its prediction for each row."""
        all_rows = np.arange(len(self.cells))
        predictions = np.zeros(len(self.cells))
        self.nodes.append(None)
        stack = [
            (
                len(self.nodes) - 1,
                0,
                all_rows,
                self._histogram(all_rows, grad_hess),
                (-np.inf, np.inf),
            )
        ]
        while stack:
            node, depth, rows, histogram, bounds = stack.pop()
            if depth == self.boosting.depth or not (
                split := self._best_split(histogram, bounds)
            ):
                value = self.boosting.learning_rate * float(
                    self._leaf(histogram[:, 0].sum(axis=1), bounds)[0]
                )
                self.nodes[node], predictions[rows] = (0, np.inf, node, value), value
                continue
            feature, split_bin, split_bounds = split
            left_mask = (
                self.cells[rows, feature] <= feature * self.boosting.n_bins + split_bin
            )
            children = (rows[left_mask], rows[~left_mask])
            smaller_child = min(children, key=len)
            smaller_histogram = self._histogram(smaller_child, grad_hess)
            self.nodes[node] = (
                feature,
                self.cuts[feature][split_bin],
                len(self.nodes),
                0.0,
            )
            for child, child_bounds in zip(children, split_bounds):
                child_histogram = (
                    smaller_histogram
                    if child is smaller_child
                    else histogram - smaller_histogram
                )
                stack.append(
                    (len(self.nodes), depth + 1, child, child_histogram, child_bounds)
                )
                self.nodes.append(None)
        return predictions

    def _histogram(self, rows: np.ndarray, grad_hess: np.ndarray) -> np.ndarray:
        """Sum the gradients and Hessians of ``rows`` by feature and bin."""
        bin_indices = self.cells[rows].ravel()
        shape = self.is_cut.shape
        sums = [
            np.bincount(
                bin_indices, np.repeat(values[rows], shape[0]), self.is_cut.size
            )
            for values in grad_hess
        ]
        return np.reshape(sums, (2, *shape))

    def _leaf(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and its loss reduction, given gradient and Hessian sums."""
        gradient = sums[0]
        hessian = sums[1] + self.boosting.l2
        value = np.clip(-gradient / hessian, *bounds)
        return value, -value * (gradient + 0.5 * hessian * value)

    def _best_split(
        self, histogram: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[int, int, tuple] | None:
        """Return the feature, bin and subtree value bounds of the best split, or None if no split qualifies."""
        left_sums = np.cumsum(histogram, axis=2)
        right_sums = left_sums[:, :, -1:] - left_sums
        (left, left_gain), (right, right_gain) = self._leaf(
            left_sums, bounds
        ), self._leaf(right_sums, bounds)
        has_min_weight = (
            np.minimum(left_sums[1], right_sums[1]) >= self.boosting.min_leaf_weight
        )
        is_valid = (
            self.is_cut
            & has_min_weight
            & (self.directions[:, None] * (right - left) >= 0)
        )
        gains = np.where(
            is_valid,
            left_gain + right_gain - self._leaf(left_sums[:, 0, -1], bounds)[1],
            -np.inf,
        )
        feature, split_bin = best = np.unravel_index(np.argmax(gains), gains.shape)
        if gains[best] <= self.boosting.min_gain:
            return None
        if not (direction := self.directions[feature]):
            return feature, split_bin, (bounds, bounds)
        # Bound the subtrees on opposite sides of the midpoint so deeper splits cannot violate monotonicity.
        midpoint = (left[best] + right[best]) / 2
        return (
            feature,
            split_bin,
            ((bounds[0], midpoint), (midpoint, bounds[1]))[::direction],
        )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return fewer than ``n_bins`` bin edges between distinct values, placed at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values.astype(np.float64), return_counts=True)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    n_gaps = n_bins // 8
    ranks = len(values) * np.arange(1, n_bins - n_gaps) / (n_bins - n_gaps)
    quantile_indices = np.minimum(
        np.searchsorted(np.cumsum(counts), ranks), len(midpoints) - 1
    )
    return midpoints[
        np.union1d(
            quantile_indices, np.argsort(-np.diff(distinct), kind="stable")[:n_gaps]
        )
    ]
