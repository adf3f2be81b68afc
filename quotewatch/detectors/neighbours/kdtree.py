"""Partition a low-dimensional feature space with a median-split k-d tree."""

from typing import NamedTuple

import numpy as np

# Above this many features, axis-aligned splits no longer separate nearby points from distant ones.
NARROW_FEATURES = 12


class KdTree(NamedTuple):
    """A k-d tree stored as parallel arrays indexed by node; node 0 is the root.

    Attributes:
        axis: The feature that a node splits on, or -1 for a leaf.
        cut: The split threshold. Values at or below it go to the left child, the rest to the right.
        low: The lower bound of the node's region along its axis.
        high: The upper bound of the node's region along its axis.
        child: The index of the left child, immediately followed by the right; for a leaf, the leaf index.
    """

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    child: np.ndarray

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's leaf and its distance to that leaf's boundary."""
        node = np.zeros(len(points), np.int64)
        clearance = np.full(len(points), np.inf)
        while len(active_idx := np.flatnonzero(self.axis[node] >= 0)):
            active_nodes = node[active_idx]
            offset = (
                points[active_idx, self.axis[active_nodes]] - self.cut[active_nodes]
            )
            clearance[active_idx] = np.minimum(clearance[active_idx], np.abs(offset))
            node[active_idx] = self.child[active_nodes] + (offset > 0)
        return self.child[node], clearance

    def leaves_within(
        self, points: np.ndarray, search_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (point, leaf, distance), sorted by point, for each point's own leaf and all in its search radius."""
        point = np.arange(len(points))
        node = np.zeros(len(points), np.int64)
        gap = np.zeros(len(points))
        matches = []
        while len(point):
            leaf = self.axis[node] < 0
            matches.append((point[leaf], self.child[node[leaf]], gap[leaf]))
            point = point[~leaf]
            node = node[~leaf]
            gap = gap[~leaf]
            value = points[point, self.axis[node]]
            offset = value - self.cut[node]
            bounds_offset = value - np.clip(value, self.low[node], self.high[node])
            far_gap = np.sqrt(gap**2 + (offset**2 - bounds_offset**2))
            in_range = far_gap < search_radii[point]
            near = self.child[node] + (offset > 0)
            far = self.child[node] + (offset <= 0)
            point = np.r_[point, point[in_range]]
            node = np.r_[near, far[in_range]]
            gap = np.r_[gap, far_gap[in_range]]
        point, leaf, gap = map(np.concatenate, zip(*matches))
        order = np.argsort(point, kind="stable")
        return point[order], leaf[order], gap[order]


def cut_into_leaves(
    points: np.ndarray, most: int, fewest: int = 1
) -> tuple[KdTree, list[np.ndarray]]:
    """Build a k-d tree with a maximum leaf size of ``most``, unless duplicate points prevent a split.

    Returns the tree and the point indices of each leaf.
    """
    queue = [(np.arange(len(points)), {})]
    nodes = []
    leaves = []
    for indices, bounds in queue:
        split = (
            _find_median_split(points[indices], fewest) if len(indices) > most else None
        )
        if split is None:
            nodes.append((-1, 0.0, 0.0, 0.0, len(leaves)))
            leaves.append(indices)
            continue
        axis, cut = split
        low, high = bounds.get(axis, (-np.inf, np.inf))
        nodes.append((axis, cut, low, high, len(queue)))
        is_left = points[indices, axis] <= cut
        queue += [
            (indices[is_left], {**bounds, axis: (low, cut)}),
            (indices[~is_left], {**bounds, axis: (cut, high)}),
        ]
    return KdTree(*map(np.array, zip(*nodes))), leaves


def _find_median_split(points: np.ndarray, fewest: int) -> tuple[int, float] | None:
    """Find the split nearest the median of the highest-variance feature with at least ``fewest`` points per side."""
    for axis in np.argsort(-points.var(axis=0)):
        values = np.sort(points[:, axis])[fewest - 1 : len(points) - fewest + 1]
        candidates = np.flatnonzero(values[:-1] < values[1:])
        if len(candidates):
            split_idx = candidates[np.argmin(np.abs(2 * candidates + 2 - len(values)))]
            midpoint = (values[split_idx] + values[split_idx + 1]) / 2
            return axis, (
                midpoint if midpoint < values[split_idx + 1] else values[split_idx]
            )
    return None
