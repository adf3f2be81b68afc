"""Partition a high-dimensional feature space by nearest k-means centroid.

In high dimensions no single feature is a good proxy for distance, and axis-aligned splits cross every cluster.
"""

from typing import NamedTuple

import numpy as np

from quotewatch.detectors.arrays import positions_by_label, row_blocks

LLOYD_STEPS = 4

# Number of points per batch when computing distances to all centroids.
BLOCK_ROWS = 2048


class Centres(NamedTuple):
    """Centroid coordinates in row-major order. Each leaf is the Voronoi cell of one centroid."""

    centres: np.ndarray

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's leaf and its distance to that leaf's boundary."""
        leaves, clearances = [], []
        for block in row_blocks(len(points), BLOCK_ROWS):
            labels, gaps = self._gaps(points[block])
            gaps[np.arange(len(labels)), labels] = np.inf
            leaves.append(labels)
            clearances.append(gaps.min(axis=1))
        return np.concatenate(leaves), np.concatenate(clearances)

    def leaves_within(
        self, points: np.ndarray, search_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (point, leaf, distance), sorted by point, for each point's own leaf and all in its search radius."""
        matches = []
        for block in row_blocks(len(points), BLOCK_ROWS):
            _, gaps = self._gaps(points[block])
            point, leaf = np.nonzero(gaps < search_radii[block, None])
            matches.append((block.start + point, leaf, gaps[point, leaf]))
        return tuple(map(np.concatenate, zip(*matches)))

    def _gaps(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid and lower bounds on its distances to that centroid's bisector planes."""
        centroids = self.centres.reshape(-1, points.shape[1])
        origin = np.median(centroids, axis=0)
        points = points - origin
        centroids = centroids - origin
        sq_norms = np.einsum("ij,ij->i", centroids, centroids)
        rel_sq_dists = sq_norms - 2 * points @ centroids.T
        labels = rel_sq_dists.argmin(axis=1)
        eps = (
            1e-13
            * (
                sq_norms
                + (sq_norms[labels] + np.einsum("ij,ij->i", points, points))[:, None]
            )
            + 1e-300
        )
        centroid_sq_dists = (
            sq_norms + sq_norms[:, None] - 2 * centroids @ centroids.T
        )[labels]
        return labels, np.maximum(
            rel_sq_dists - rel_sq_dists.min(axis=1, keepdims=True) - eps, 0
        ) / (2 * np.sqrt(centroid_sq_dists + eps))


def gather_around_centres(
    points: np.ndarray, most: int, fewest: int = 1
) -> tuple[Centres, list[np.ndarray]]:
    """Fit k-means with an average cluster size of ``most`` and a minimum of ``fewest``.

    Returns the centroids and the point indices of each cluster.
    """
    centroids = points[np.random.default_rng(0).permutation(len(points))[::most]]
    for _ in range(LLOYD_STEPS):
        clusters = positions_by_label(Centres(centroids).locate(points)[0])
        centroids = np.array([points[cluster].mean(axis=0) for cluster in clusters])
    # Require twice the minimum size to allow for points that are equidistant from two centroids.
    cluster_sizes = np.bincount(
        Centres(centroids).locate(points)[0], minlength=len(centroids)
    )
    partitioner = Centres(
        centroids[cluster_sizes >= min(2 * fewest, cluster_sizes.max())]
    )
    return partitioner, positions_by_label(partitioner.locate(points)[0])
