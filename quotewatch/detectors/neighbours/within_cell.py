"""Exact k-nearest-neighbour search within a single cell: the part of the search that runs inside one task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quotewatch.detectors.arrays import index_within_group, row_blocks
from quotewatch.detectors.neighbours.kdtree import NARROW_FEATURES, cut_into_leaves

# Distances are rounded to this many decimals so that ties do not depend on floating-point error.
DECIMALS = 6

# Maximum number of nearby queries batched together against the same candidates.
BLOCK_ROWS = 256

# If a block's search region overlaps more bounding boxes than this, each box is also checked against each query.
FEW_BOXES = 8

# Approximate number of query-member pairs compared per block for high-dimensional data.
WIDE_BLOCK_PAIRS = 1 << 20

# Each block is (query indices, search radius per query, sorted candidate indices).
Blocks = Iterator[tuple[np.ndarray | slice, np.ndarray, np.ndarray]]


def add_rounding_margin(distance):
    """Return a safe upper bound (array or column) on every distance that rounds to at most ``distance``."""
    return distance * (1 + 1e-12) + 1.1 * 10.0**-DECIMALS


def nearest(
    members: np.ndarray,
    queries: np.ndarray,
    k: int,
    max_distances: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and rounded distances of each query's ``k`` nearest members, sorted by distance.

    Ties are broken by lowest index. With ``max_distances``, members beyond a query's maximum distance may be
    omitted, and unfilled slots have an infinite distance.
    """
    k = min(k, len(members))
    _, unique_idx, inverse_idx = np.unique(
        _assign_distinct_point_ids(queries), return_index=True, return_inverse=True
    )
    queries = queries[unique_idx]
    bounds = np.zeros(len(unique_idx))
    np.maximum.at(
        bounds,
        inverse_idx,
        np.inf if max_distances is None else add_rounding_margin(max_distances),
    )
    indices = np.zeros((len(queries), k), np.int64)
    distances = np.full((len(queries), k), np.inf)
    iter_blocks = (
        _blocks_with_near_members
        if members.shape[1] <= NARROW_FEATURES
        else _blocks_with_all_members
    )
    for block, radii, candidates in iter_blocks(members, queries, k, bounds):
        nearest_idx, distances[block] = _rank_candidates(
            members[candidates], queries[block], k, radii
        )
        indices[block] = candidates[nearest_idx]
    return indices[inverse_idx], distances[inverse_idx]


def _blocks_with_near_members(
    members: np.ndarray, queries: np.ndarray, k: int, bounds: np.ndarray
) -> Blocks:
    """Yield blocks of nearby queries, each with the candidates that remain after bounding-box pruning."""
    boxes = _BoundingBoxes(members, _limit_duplicates(members, k))
    for block in cut_into_leaves(queries, BLOCK_ROWS)[1]:
        radii = bounds[block]
        if np.isinf(radii).any():
            seeds = boxes.around(_upper_median(queries[block]), max(4 * k, BLOCK_ROWS))
            radii = _approximate_distances(members[seeds], queries[block], k, radii)[2]
        # Batch isolated queries separately to avoid comparing their many candidates with the other queries.
        is_isolated = radii > 2 * _upper_median(radii)
        for mask in filter(np.any, (~is_isolated, is_isolated)):
            if len(candidates := boxes.within(queries[block[mask]], radii[mask])):
                yield block[mask], radii[mask], candidates


def _blocks_with_all_members(
    members: np.ndarray, queries: np.ndarray, k: int, bounds: np.ndarray
) -> Blocks:
    """Yield large query blocks for brute-force search; bounding boxes prune very little in high dimensions."""
    candidates = np.sort(_limit_duplicates(members, k))
    for block in row_blocks(
        len(queries), max(BLOCK_ROWS, WIDE_BLOCK_PAIRS // len(candidates))
    ):
        yield block, bounds[block], candidates


class _BoundingBoxes:
    """Spatial index over a subset of a cell's points, with one bounding box per k-d tree leaf."""

    def __init__(self, points: np.ndarray, eligible_idx: np.ndarray):
        self.points = points
        self.members = [
            eligible_idx[leaf]
            for leaf in cut_into_leaves(points[eligible_idx], BLOCK_ROWS)[1]
        ]
        self.sizes = np.array([len(members) for members in self.members])
        sorted_points = points[np.concatenate(self.members)]
        offsets = np.cumsum(self.sizes) - self.sizes
        self.lows = np.minimum.reduceat(sorted_points, offsets)
        self.highs = np.maximum.reduceat(sorted_points, offsets)
        self.centres = np.add.reduceat(sorted_points, offsets) / self.sizes[:, None]

    def around(self, centre: np.ndarray, n_points: int) -> np.ndarray:
        """Return at least ``n_points`` point indices, if available, from the boxes closest to ``centre``."""
        closest = np.argsort(((self.centres - centre) ** 2).sum(axis=1))
        return self._members_of(
            closest[: np.searchsorted(np.cumsum(self.sizes[closest]), n_points) + 2]
        )

    def within(self, queries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return sorted candidate indices that include every point within any query's distance bound."""
        low = (queries - bounds[:, None]).min(axis=0)
        high = (queries + bounds[:, None]).max(axis=0)
        boxes = np.flatnonzero(((self.lows <= high) & (self.highs >= low)).all(axis=1))
        if len(boxes) > FEW_BOXES:
            axes = zip(queries.T, self.lows[boxes].T, self.highs[boxes].T)
            sq_distances = sum(
                (x - np.clip(x, lows[:, None], highs[:, None])) ** 2
                for x, lows, highs in axes
            )
            boxes = boxes[(sq_distances <= bounds**2).any(axis=1)]
        candidates = self._members_of(boxes)
        coords = self.points.take(candidates, axis=0)
        return np.sort(candidates[((coords <= high) & (coords >= low)).all(axis=1)])

    def _members_of(self, boxes: np.ndarray) -> np.ndarray:
        return (
            np.concatenate([self.members[box] for box in boxes])
            if len(boxes)
            else boxes
        )


def _upper_median(values: np.ndarray) -> np.ndarray:
    return np.sort(values, axis=0)[len(values) // 2]


def _assign_distinct_point_ids(points: np.ndarray) -> np.ndarray:
    """Dictionary-encode points so that duplicates share an integer ID."""
    as_bytes = pa.Array.from_buffers(
        pa.binary(points[0].nbytes), len(points), [None, pa.py_buffer(points.tobytes())]
    )
    return as_bytes.dictionary_encode().indices.to_numpy()


def _limit_duplicates(points: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's first ``k`` occurrences; later duplicates can never rank in the top ``k``."""
    point_ids = _assign_distinct_point_ids(points)
    order = np.argsort(point_ids, kind="stable")
    return order[index_within_group(point_ids[order]) < k]


def _approximate_distances(
    candidates: np.ndarray, queries: np.ndarray, k: int, known_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return approximate squared distances, their cutoff for the ``k`` nearest, and a bound on the exact distance.

    Distances are computed with a single matrix product. The k-th smallest of the per-group candidate minima
    is a tight upper bound on the k-th smallest distance overall, and is much cheaper to compute.
    """
    centre = _upper_median(queries)
    queries = queries - centre
    candidates = candidates - centre
    query_sq = np.einsum("ij,ij->i", queries, queries)
    candidate_sq = np.einsum("ij,ij->i", candidates, candidates)
    augmented_queries = np.column_stack([-2 * queries, query_sq, np.ones(len(queries))])
    sq_distances = (
        augmented_queries
        @ np.column_stack([candidates, np.ones(len(candidates)), candidate_sq]).T
    )
    n_groups = len(candidates) // max(1, len(candidates) // (3 * k))
    minima = (
        sq_distances[:, : len(candidates) // n_groups * n_groups]
        .reshape(len(queries), -1, n_groups)
        .min(axis=1)
    )
    kth_idx = min(k, n_groups) - 1
    kth_sq_distance = np.minimum(
        np.abs(np.partition(minima, kth_idx, axis=1)[:, kth_idx]), known_bounds**2
    )
    tolerance = 1e-14 * (queries.shape[1] + 4) * (query_sq + kth_sq_distance)
    bounds = add_rounding_margin(np.sqrt(kth_sq_distance + tolerance))
    return sq_distances, bounds**2 + tolerance, bounds


def _rank_candidates(
    candidates: np.ndarray, queries: np.ndarray, k: int, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter candidates by approximate distance, then return the top ``k`` by exact distance and index."""
    if len(candidates) > max(BLOCK_ROWS, k) and bounds.max() < 2 * add_rounding_margin(
        0
    ):
        # Fast path for near-duplicates: if the first candidates tie at distance 0, no later one can outrank them.
        indices, distances = _rank_candidates(
            candidates[: max(BLOCK_ROWS, k)], queries, k, bounds
        )
        if not distances.any():
            return indices, distances
    approx_sq_distances, cutoffs, _ = _approximate_distances(
        candidates, queries, k, bounds
    )
    query_idx, candidate_idx = np.divmod(
        np.flatnonzero(approx_sq_distances <= cutoffs[:, None]), len(candidates)
    )
    sq_distances = sum(
        (x.take(query_idx) - y.take(candidate_idx)) ** 2
        for x, y in zip(queries.T, candidates.T)
    )
    slot = index_within_group(query_idx)
    shape = (len(queries), max(k, slot.max(initial=0) + 1))
    indices = np.zeros(shape, np.int64)
    distances = np.full(shape, np.inf)
    indices[query_idx, slot], distances[query_idx, slot] = candidate_idx, np.round(
        np.sqrt(sq_distances), DECIMALS
    )
    top_k = (
        np.arange(len(queries))[:, None],
        np.argsort(distances, axis=1, kind="stable")[:, :k],
    )
    return indices[top_k], distances[top_k]
