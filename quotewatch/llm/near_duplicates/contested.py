"""Resolves LSH buckets where some members did not match the pivot, without missing edges or enumerating pairs.

A member is pruned if too few of its shingles occur in other components, which filters out documents that only
share a passage. The rest are compared by matrix multiplication in tiles of bounded size, and each tile returns
only a spanning forest. Members of the pivot's own component are never compared with one another.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.arrays import flatten_list_column
from quotewatch.llm.arrays import dense_ids, pair_ids, duplicate_mask
from quotewatch.llm.frames import shuffle_join, shuffle_partitions
from quotewatch.llm.near_duplicates.components import (
    ConnectedComponents,
    local_connected_components,
)
from quotewatch.llm.near_duplicates.sketches import MinHash
from quotewatch.session import checkpoint, checkpoint_measured

# Approximate limits on the sets and shingles per block. A tile is a pair of blocks.
BLOCK_SETS = 1_000
BLOCK_SHINGLES = 500_000
SLAB_COLUMNS = 2_048


def find_cross_component_links(
    members: DataFrame,
    node_shingles: DataFrame,
    components: ConnectedComponents,
    settings: MinHash,
) -> DataFrame | None:
    """Return edges connecting all components that have similar members in a bucket, or None if there are none.

    Args:
        members: ``node``, ``bucket`` and ``pivot`` of each non-pivot member. Pivots are already fully compared.
        node_shingles: Each ``node`` and its ``shingles``.
        components: The connected components found so far.
        settings: MinHash settings, which define the similarity threshold.
    """
    members, metrics = checkpoint_measured(
        _filter_multi_component_keys(
            checkpoint(components.label(members, "node", "component")), "bucket"
        )
    )
    if not metrics["rows"]:
        return None
    members = checkpoint(
        shuffle_join(
            members, _filter_by_overlap_bound(members, node_shingles, settings), "node"
        )
    )
    members = components.label(
        _filter_multi_component_keys(members, "bucket"), "pivot", "group"
    )
    members, metrics = checkpoint_measured(
        members.select("group", "node", "component", "n_shingles").distinct()
    )
    if not metrics["rows"]:
        return None
    with_shingles = shuffle_join(_assign_tiles(members), node_shingles, "node")
    tile_keys = ["group", "low", "high"]
    tiles = with_shingles.repartition(
        shuffle_partitions(node_shingles.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    edges = tiles.applyInArrow(
        lambda rows: _spanning_links(rows, settings), "node bigint, other bigint"
    )
    edges, metrics = checkpoint_measured(edges)
    return edges if metrics["rows"] else None


def _filter_multi_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs in more than one component."""
    keys = (
        rows.groupBy(key)
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return shuffle_join(rows, checkpoint(keys.select(key)), key)


def _filter_by_overlap_bound(
    members: DataFrame, node_shingles: DataFrame, settings: MinHash
) -> DataFrame:
    """Return the nodes that share enough shingles with all other components combined to reach the threshold."""
    nodes = members.select("node", "component", "n_shingles").distinct()
    shingles = shuffle_join(nodes, node_shingles, "node").select(
        *nodes.columns, F.explode("shingles").alias("shingle")
    )
    shared_counts = (
        _filter_multi_component_keys(shingles, "shingle")
        .groupBy("node", "n_shingles")
        .count()
    )
    return shared_counts.filter(
        settings.links(F.col("count"), F.col("count"), F.col("n_shingles"))
    ).select("node")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group's members into blocks, and replicate each member to every tile of its block.

    Outer members, whose component differs from the group id, go in the first blocks and are paired with all
    blocks. Inner members go in the remaining blocks and are paired only with outer blocks.
    """
    is_outer = F.col("component") != F.col("group")
    weight = F.greatest(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_SETS))
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_outer, weight).otherwise(0))).alias("n_outer"),
        F.ceil(F.sum(F.when(is_outer, 0).otherwise(weight))).alias("n_inner"),
    )
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    node_hash = F.xxhash64("node")
    block = (
        F.when(is_outer, F.pmod(node_hash, n_outer))
        .otherwise(n_outer + F.pmod(node_hash, n_inner))
        .alias("block")
    )
    paired_block = F.explode(
        F.sequence(F.lit(0), F.when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1)
    )
    replicated = shuffle_join(members, checkpoint(block_counts), "group").select(
        "*", block, paired_block.alias("partner")
    )
    low = F.least("block", "partner").alias("low")
    high = F.greatest("block", "partner").alias("high")
    return replicated.select("group", low, high, "block", "node", "component")


def _spanning_links(tile: pa.Table, settings: MinHash) -> pa.Table:
    """Compare a tile's two blocks by exact Jaccard, and link each component to the smallest one it connects to."""
    component_ids, component_indices = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    sizes = (
        tile["shingles"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
    )
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
        for side in ("low", "high")
    )
    overlaps = _count_shared_shingles(
        dense_ids(flatten_list_column(tile, "shingles")),
        sizes,
        component_indices,
        left,
        right,
    )
    rows, columns = np.nonzero(
        settings.links(overlaps, sizes[left, None], sizes[right])
    )
    roots = component_ids[
        local_connected_components(
            len(component_ids),
            component_indices[left[rows]],
            component_indices[right[columns]],
        )
    ]
    return pa.table(
        {
            "node": component_ids[roots != component_ids],
            "other": roots[roots != component_ids],
        }
    )


def _count_shared_shingles(
    shingles: np.ndarray,
    sizes: np.ndarray,
    component_indices: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Count the shingles each ``left`` set shares with each ``right`` set. Only cross-component counts are exact."""
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    is_cross_component = (
        np.bincount(
            shingles[
                ~duplicate_mask(pair_ids(shingles, component_indices[set_indices]))
            ]
        )
        > 1
    )
    set_indices = set_indices[is_cross_component[shingles]]
    columns = (np.cumsum(is_cross_component) - 1)[
        shingles[is_cross_component[shingles]]
    ]
    overlaps = np.zeros((len(left), len(right)))
    n_columns = is_cross_component.sum()
    for start in range(0, n_columns, SLAB_COLUMNS):
        in_range = (start <= columns) & (columns < start + SLAB_COLUMNS)
        incidence = np.zeros(
            (len(sizes), min(SLAB_COLUMNS, n_columns - start)), np.float32
        )
        incidence[set_indices[in_range], columns[in_range] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps
