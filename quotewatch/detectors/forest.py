"""Isolation forest (Liu, Ting and Zhou 2008): anomalies take fewer random splits to isolate than normal rows.

By definition, a forest trains on at most ``trees * tree_rows`` rows of a series. These are selected by filtering
on each row's random sampling key (``draw``). A single task fits the forest, and scoring is a map over all rows.
"""

from collections.abc import Iterator
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.arrays import (
    to_single_row_table,
    feature_matrix,
    row_blocks,
    with_columns,
)
from quotewatch.detectors.base import Model
from quotewatch.detectors.groups import cogroup_in_slices, get_schema_ddl, map_groups
from quotewatch.detectors.model_table import ModelTable
from quotewatch.detectors.points import Points
from quotewatch.detectors.settings import Settings
from quotewatch.session import checkpoint

EULER_CONSTANT = 0.5772156649

# Trees are traversed in blocks of about this many (row, tree) pairs, which fit in the CPU cache.
BLOCK_PAIRS = 1 << 14

# In this range of row counts, evaluating every split on whole columns is faster than per-row traversal.
FEWEST_SWEPT_ROWS = 5_000
MOST_SWEPT_ROWS = 100_000
SCORED_CHUNK_BYTES = 6 << 20

# A series of up to about this many rows takes fewer bytes than its forest.
REGROWN_ROWS = 2_000

NODE_SCHEMA = "tree int, node int, feature string, split_value double, n_rows int"
FOREST_SCHEMA = (
    "series bigint, tree array<bigint>, node array<bigint>, feature array<bigint>, split_value array<double>,"
    " n_rows array<bigint>"
)


class ForestNodes(NamedTuple):
    """A forest stored as parallel arrays, with one entry per node.

    Node 1 is a tree's root; node i sends values up to ``split_value`` to 2i and the others to 2i + 1.
    Leaves have ``feature`` set to -1. ``n_rows`` counts the sampled rows that reached a node.

    During fitting and scoring, all trees are indexed as one heap whose roots are T to 2T - 1, so that one
    vectorised operation handles a whole level of the forest.
    """

    tree: np.ndarray
    node: np.ndarray
    feature: np.ndarray
    split_value: np.ndarray
    n_rows: np.ndarray


def average_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    harmonic = np.log(np.maximum(n_rows - 1, 1)) + EULER_CONSTANT
    return np.where(n_rows > 2, 2 * harmonic - 2 * (n_rows - 1) / n_rows, n_rows - 1.0)


def fit_forest(
    features: np.ndarray, sampling_keys: np.ndarray, settings: Settings
) -> ForestNodes:
    """Fit all trees level by level, each on its own subsample of the rows with the lowest sampling keys."""
    rng = np.random.default_rng(settings.seed)
    n_trees = settings.trees
    sample = features[
        np.argsort(sampling_keys, kind="stable")[: n_trees * settings.tree_rows]
    ]
    tree_rows = min(settings.tree_rows, len(sample))
    depth = (tree_rows - 1).bit_length()
    # Subsamples are sliced from permutations of the sample, so that every row is used about equally often.
    rows_per_permutation = len(sample) // tree_rows * tree_rows
    permutations = [
        rng.permutation(len(sample))[:rows_per_permutation]
        for _ in range(0, n_trees * tree_rows, rows_per_permutation)
    ]
    values = sample.T.take(np.concatenate(permutations)[: n_trees * tree_rows], axis=1)

    heap_size = (2 * n_trees) << depth
    feature = np.full(heap_size, -1)
    split_value = np.zeros(heap_size)
    n_rows = np.zeros(heap_size, np.int64)
    n_rows[n_trees : 2 * n_trees] = tree_rows
    row_idx = np.arange(n_trees * tree_rows)
    node_idx = row_idx // tree_rows
    for level in range(depth):
        width = n_trees << level
        split_feature, split = _choose_random_splits(
            values, node_idx, *_draw_stratified_uniforms(rng, n_trees, level)
        )
        feature[width : 2 * width], split_value[width : 2 * width] = (
            split_feature,
            split,
        )
        # Rows in leaves also move down, which is cheaper than filtering them out, but are no longer counted.
        node_idx = 2 * node_idx + (
            values.take((split_feature * len(row_idx)).take(node_idx) + row_idx)
            > split.take(node_idx)
        )
        n_rows[2 * width : 4 * width] = np.bincount(
            node_idx, minlength=2 * width
        ) * np.repeat(split_feature >= 0, 2)

    occupied = np.flatnonzero(n_rows)
    level = np.log2(occupied // n_trees).astype(np.int64)
    root = occupied >> level
    return ForestNodes(
        root - n_trees,
        occupied - ((root - 1) << level),
        feature[occupied],
        split_value[occupied],
        n_rows[occupied],
    )


def _draw_stratified_uniforms(
    rng: np.random.Generator, n_trees: int, level: int
) -> np.ndarray:
    """Draw two uniform numbers per node of a level, stratified across the trees to reduce score variance."""
    shape = (2, n_trees, 1 << level)
    strata = rng.permuted(np.broadcast_to(np.arange(n_trees)[:, None], shape), axis=1)
    return ((strata + rng.random(shape)) / n_trees).reshape(2, -1)


def _choose_random_splits(
    values: np.ndarray,
    node_idx: np.ndarray,
    feature_draws: np.ndarray,
    split_draws: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node, choose a non-constant feature (-1 if there is none) and a split value within its range."""
    lows, highs = (
        np.full((len(values), len(split_draws)), fill_value)
        for fill_value in (np.inf, -np.inf)
    )
    for low, high, column in zip(lows, highs, values):
        np.minimum.at(low, node_idx, column)
        np.maximum.at(high, node_idx, column)
    varying_counts = np.cumsum(lows < highs, axis=0)
    internal = np.flatnonzero(varying_counts[-1])
    split_feature = np.full(len(split_draws), -1)
    split = np.zeros(len(split_draws))
    split_feature[internal] = (
        varying_counts[:-1] <= feature_draws * varying_counts[-1]
    ).sum(axis=0)[internal]
    low = lows[split_feature[internal], internal]
    high = highs[split_feature[internal], internal]
    split[internal] = np.minimum(
        low + split_draws[internal] * (high - low), np.nextafter(high, low)
    )
    return split_feature, split


def forest_scores(nodes: ForestNodes, features: np.ndarray) -> np.ndarray:
    """Return ``2 ** -(mean path length / expected path length)`` for each row, between 0 and 1."""
    n_trees = nodes.tree.max() + 1
    level = np.log2(nodes.node).astype(np.int64)
    depth = level.max()
    is_internal = nodes.feature >= 0
    heap_idx = ((n_trees + nodes.tree - 1) << level) + nodes.node
    # Leaves send every row to the left, so all rows end on the last level, where the path lengths are stored.
    heap_size = (2 * n_trees) << depth
    feature = np.zeros(heap_size, np.int64)
    split = np.full(heap_size, np.inf)
    path_length = np.zeros(heap_size)
    feature[heap_idx[is_internal]], split[heap_idx[is_internal]] = (
        nodes.feature[is_internal],
        nodes.split_value[is_internal],
    )
    path_length[(heap_idx << (depth - level))[~is_internal]] = level[
        ~is_internal
    ] + average_path_length(nodes.n_rows[~is_internal])

    find_leaves = (
        _find_leaves_by_sweep
        if len(features) >= FEWEST_SWEPT_ROWS
        else _find_leaves_by_traversal
    )
    mean_paths = [
        path_length.take(leaves).mean(axis=1)
        for leaves in find_leaves(features, feature, split, n_trees, depth)
    ]
    return 2 ** -(np.concatenate(mean_paths) / average_path_length(nodes.n_rows.max()))


def _find_leaves_by_traversal(
    features: np.ndarray,
    feature: np.ndarray,
    split: np.ndarray,
    n_trees: int,
    depth: int,
) -> Iterator[np.ndarray]:
    """Yield, block by block, the heap index of the last-level node that each row reaches in every tree."""
    for block in np.array_split(features, 1 + len(features) * n_trees // BLOCK_PAIRS):
        heap_idx = np.tile(np.arange(n_trees, 2 * n_trees), len(block))
        row_offsets = np.repeat(np.arange(0, block.size, block.shape[1]), n_trees)
        for _ in range(depth):
            goes_right = block.take(feature.take(heap_idx) + row_offsets) > split.take(
                heap_idx
            )
            heap_idx += heap_idx
            heap_idx += goes_right
        yield heap_idx.reshape(-1, n_trees)


def _find_leaves_by_sweep(
    features: np.ndarray,
    feature: np.ndarray,
    split: np.ndarray,
    n_trees: int,
    depth: int,
) -> Iterator[np.ndarray]:
    """Find the same leaves as ``_find_leaves_by_traversal`` by evaluating each split on all rows at once.

    Feature values are replaced by their rank among the split values.
    """
    thresholds = np.unique(split)
    width = 1 << int(depth)
    split_feature = feature.tolist()
    split_rank = np.searchsorted(thresholds, split).tolist()
    is_internal = np.isfinite(split).tolist()
    offset_type = np.min_scalar_type(width - 1).type
    roots = np.arange(n_trees, 2 * n_trees)

    def find_leaf_offsets(
        node: int, height: int, ranks: list[np.ndarray]
    ) -> np.ndarray:
        if not is_internal[node]:
            return offset_type((node << height) % width)
        left = find_leaf_offsets(2 * node, height - 1, ranks)
        right = find_leaf_offsets(2 * node + 1, height - 1, ranks)
        return left + (ranks[split_feature[node]] > split_rank[node]).view(np.uint8) * (
            right - left
        )

    for block in np.array_split(features, 1 + len(features) // MOST_SWEPT_ROWS):
        ranks = [
            np.searchsorted(thresholds, values).astype(
                np.min_scalar_type(len(thresholds))
            )
            for values in block.T
        ]
        leaf_offsets = np.empty((n_trees, len(block)), offset_type)
        for tree, root in enumerate(roots.tolist()):
            leaf_offsets[tree] = find_leaf_offsets(root, int(depth), ranks)
        for rows in row_blocks(len(block), 1 + BLOCK_PAIRS // n_trees):
            yield np.ascontiguousarray(leaf_offsets[:, rows].T) + roots * width


def _add_scores(forest: dict[str, Any], rows: pa.Table) -> pa.Table:
    nodes = ForestNodes(*(forest[name] for name in ForestNodes._fields))
    return with_columns(rows, forest_score=forest_scores(nodes, feature_matrix(rows)))


def _fit_forest_on_sample(
    sample: pa.Table, settings: Settings
) -> dict[str, np.ndarray]:
    sample = sample.sort_by("row_id")
    return fit_forest(
        feature_matrix(sample), sample["draw"].to_numpy(), settings
    )._asdict()


def _fit_forest_per_series(
    samples: DataFrame, settings: Settings, n_tasks: int
) -> DataFrame:
    def fit_series(sample: pa.Table) -> pa.Table:
        return to_single_row_table(
            series=sample["series"][0].as_py(),
            **_fit_forest_on_sample(sample, settings),
        )

    return map_groups(samples, "series", fit_series, FOREST_SCHEMA, n_tasks)


def _explode_nodes(forests: DataFrame, features: list[str]) -> DataFrame:
    is_internal = F.col("feature") >= 0
    return forests.select(
        "series", F.inline(F.arrays_zip(*ForestNodes._fields))
    ).select(
        "series",
        F.col("tree").cast("int"),
        F.col("node").cast("int"),
        F.get(F.lit(features), F.col("feature").cast("int")).alias("feature"),
        F.when(is_internal, F.col("split_value")).alias("split_value"),
        F.col("n_rows").cast("int"),
    )


class ForestModel(Model):
    """One isolation forest per series."""

    cutoff_basis = "forest_score"

    def __init__(self, forests: DataFrame, is_single: bool = False):
        self._forests = ModelTable(forests, "series", is_single)

    @staticmethod
    def score_short_series(
        features: np.ndarray, sampling_keys: np.ndarray, settings: Settings
    ) -> dict[str, np.ndarray]:
        scores = forest_scores(fit_forest(features, sampling_keys, settings), features)
        return {
            "forest_score": scores,
            "forest_cutoff": np.quantile(scores, 1 - settings.contamination),
        }

    @classmethod
    def fit(cls, points: Points, settings: Settings) -> Self:
        samples = points.lowest_draws(settings.trees * settings.tree_rows)
        if not points.is_single and points.n_rows <= points.n_series * REGROWN_ROWS:
            return _LazyForests(points, samples, settings)
        return cls(
            _fit_forest_per_series(samples, settings, points.series_tasks),
            points.is_single,
        )

    def score_new(self, rows: DataFrame, n_rows: int) -> DataFrame:
        return self._forests.apply(
            rows,
            _add_scores,
            f"{get_schema_ddl(rows)}, forest_score double",
            SCORED_CHUNK_BYTES,
        )

    def to_tables(self, features: list[str]) -> dict[str, DataFrame]:
        return {"nodes": _explode_nodes(self._forests.frame, features)}

    @classmethod
    def from_tables(
        cls, tables: dict[str, DataFrame], features: list[str], settings: Settings
    ) -> Self:
        node = F.struct(
            *[
                F.col(name).cast("bigint").alias(name)
                for name in ("tree", "node", "n_rows")
            ],
            (
                F.coalesce(
                    F.array_position(F.lit(features), F.col("feature")), F.lit(0)
                )
                - 1
            ).alias("feature"),
            F.coalesce("split_value", F.lit(0.0)).alias("split_value"),
        )
        # The collected list is bounded: a forest has fewer than 2 * trees * tree_rows nodes for any series length.
        forests = (
            tables["nodes"].groupBy("series").agg(F.collect_list(node).alias("nodes"))
        )
        return cls(
            forests.select(
                "series",
                *[F.col("nodes")[name].alias(name) for name in ForestNodes._fields],
            )
        )


class _LazyForests(ForestModel):
    """Forests for short series, stored as their training rows and refitted deterministically at scoring time."""

    def __init__(self, points: Points, samples: DataFrame, settings: Settings):
        self._points = points
        self._pools = samples
        self._settings = settings

    def score_new(self, rows: DataFrame, n_rows: int) -> DataFrame:
        settings = self._settings
        schema = f"{get_schema_ddl(rows)}, forest_score double"

        def fit_and_score(row_slice: pa.Table, sample: pa.Table) -> pa.Table:
            return _add_scores(_fit_forest_on_sample(sample, settings), row_slice)

        return cogroup_in_slices(
            checkpoint(rows),
            self._pools,
            "series",
            fit_and_score,
            schema,
            n_rows,
            self._points.n_rows,
        )

    def to_tables(self, features: list[str]) -> dict[str, DataFrame]:
        return {
            "nodes": _explode_nodes(
                _fit_forest_per_series(
                    self._pools, self._settings, self._points.series_tasks
                ),
                features,
            )
        }
