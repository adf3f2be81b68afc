"""Compute local outlier factors (LOF) from nearest-neighbour lists.

A row's radius (k-distance) is the distance to its k-th nearest neighbour, excluding itself. Its local
reachability density is the inverse of its mean reachability distance, where the reachability distance is the
larger of the distance to a neighbour and that neighbour's radius. Its LOF is the ratio of its neighbours'
mean density to its own.

Each list holds k + 1 rows, including the row itself, which supports both scoring modes: excluding the row
gives the classic LOF, and excluding the last entry gives the novelty score it would get as an unseen row.
A series of n <= k rows has lists of length n, which implicitly sets k = n - 1.

Radii and then densities must be joined to every list that references their row. They are broadcast when small
enough. Otherwise, joining on every list entry would shuffle k times the table; since nearby rows share most
of their neighbours, each value is instead joined once per block of lists. A row whose one- and two-hop
neighbours are all in the same task is resolved locally. Only the remaining lists are packed and shuffled
(see ``parcels``).
"""

from collections.abc import Callable
from typing import NamedTuple, Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.arrays import (
    to_single_row_table,
    feature_matrix,
    with_columns,
)
from quotewatch.detectors.groups import cogroup
from quotewatch.detectors.neighbours.search import radius
from quotewatch.detectors.parcels import (
    PACKED_LISTS_SCHEMA,
    pack_neighbour_lists,
    labelled_parcel,
    map_blocks,
    unpack,
)
from quotewatch.operators.skew import fits_broadcast, with_join_hint
from quotewatch.session import (
    checkpoint,
    checkpoint_measured,
    no_rows,
    estimate_task_count,
)

# Added to the mean reachability distance to keep the density of duplicate rows finite.
MIN_REACHABILITY_DISTANCE = 1e-10

DENSITY_SCHEMA = "row_id bigint, radius double, density double"
SCORE_SCHEMA = "row_id bigint, lof_score double, lof_factor double, lof_radius double"

RESOLVED_COLUMNS = ("radius", "density", "factor", "new_radius", "new_score")
RESOLVED_SCHEMA = ", ".join(
    ["row_id array<bigint>", *[f"{name} array<double>" for name in RESOLVED_COLUMNS]]
)

# Takes a column name and its values for a block's local rows, and returns its value for every neighbour entry.
Lookup = Callable[[str, np.ndarray], np.ndarray]


class NeighbourListJoin(Protocol):
    """Strategy for joining neighbour lists with the values of the rows they reference."""

    def densities(self) -> DataFrame:
        """Return each row's ``radius`` and ``density``. The lists must belong to the training rows."""

    def scores(self, densities: DataFrame, as_new: bool) -> DataFrame:
        """Return each row's ``lof_score``, its classic ``lof_factor`` and the ``lof_radius`` used for scoring."""


def join_lists(
    neighbour_lists: DataFrame, n_lists: int, n_fitted: int, are_new: bool = False
) -> NeighbourListJoin:
    """Choose a join strategy for ``n_lists`` training or new rows with neighbours among ``n_fitted`` rows."""
    # The densities are not computed yet, but their row count and fixed row width are known.
    if fits_broadcast(no_rows(neighbour_lists.sparkSession, DENSITY_SCHEMA), n_fitted):
        return _BroadcastJoin(neighbour_lists)
    return _BlockJoin(neighbour_lists, n_lists, are_new)


def compute_classic_lof(neighbour_lists: DataFrame, n_rows: int) -> DataFrame:
    """Return each ``row_id`` with its ``factor``, given the neighbour lists of all ``n_rows`` training rows."""
    joined = join_lists(neighbour_lists, n_rows, n_rows)
    return joined.scores(joined.densities(), as_new=False).selectExpr(
        "row_id", "lof_factor as factor"
    )


class Lists(NamedTuple):
    """A task's neighbour lists, one per matrix row. Arguments named ``neighbour_*`` have the same shape."""

    row_ids: np.ndarray
    neighbours: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> Self:
        """Build from a block of equal-length neighbour lists."""
        return cls(
            block["row_id"].to_numpy(),
            feature_matrix(block, "neighbours"),
            feature_matrix(block, "distances"),
        )

    def counted(self, as_new: bool) -> np.ndarray:
        """Return a mask selecting k neighbours per row.

        Excludes the row itself, or the last entry if the row is new or duplicates displaced it from its own list.
        """
        mask = as_new | (self.neighbours != self.row_ids[:, None])
        mask[mask.all(axis=1), -1] = False
        return mask

    def radii(self, as_new: bool = False) -> np.ndarray:
        """Return each row's distance to its k-th nearest neighbour."""
        return self.distances[:, -2 if as_new else -1]

    def densities(
        self, neighbour_radii: np.ndarray, as_new: bool = False
    ) -> np.ndarray:
        """Return each row's local reachability density."""
        return 1 / (
            MIN_REACHABILITY_DISTANCE
            + np.maximum(self.distances, neighbour_radii).mean(
                axis=1, where=self.counted(as_new)
            )
        )

    def scores(
        self,
        neighbour_radii: np.ndarray,
        neighbour_densities: np.ndarray,
        as_new: bool = False,
    ) -> np.ndarray:
        """Return each row's LOF, the ratio of its neighbours' mean density to its own."""
        return neighbour_densities.mean(
            axis=1, where=self.counted(as_new)
        ) / self.densities(neighbour_radii, as_new)


class _BroadcastJoin:
    """Explodes the neighbour lists, broadcast-joins their values, and aggregates per row before any shuffle."""

    def __init__(self, neighbour_lists: DataFrame):
        self._radii = neighbour_lists.select("row_id", radius().alias("radius"))
        self_index_expr = "coalesce(nullifzero(array_position(neighbours, row_id)), size(neighbours)) - 1 as own_place"
        self._entries = (
            neighbour_lists.selectExpr("*", self_index_expr)
            .selectExpr(
                "row_id",
                "distances",
                "own_place",
                "posexplode(neighbours) as (place, neighbour)",
            )
            .selectExpr(
                "row_id",
                "neighbour",
                "distances[place] as distance",
                "place != own_place as counts_classically",
                "place != size(distances) - 1 as counts_as_new",
            )
        )

    def densities(self) -> DataFrame:
        density_expr = f"1 / {self._mean_reach('counts_classically')} as density"
        return self._aggregate(self._radii, "max(distance) as radius", density_expr)

    def scores(self, densities: DataFrame, as_new: bool) -> DataFrame:
        def lof_expr(filter_col: str) -> str:
            return f"avg(density) filter (where {filter_col}) * {self._mean_reach(filter_col)}"

        filter_col = "counts_as_new" if as_new else "counts_classically"
        return self._aggregate(
            densities,
            f"{lof_expr(filter_col)} as lof_score",
            f"{lof_expr('counts_classically')} as lof_factor",
            f"max(distance) filter (where {filter_col}) as lof_radius",
        )

    def _aggregate(self, values: DataFrame, *agg_exprs: str) -> DataFrame:
        neighbour_values = F.broadcast(values.withColumnRenamed("row_id", "neighbour"))
        return (
            self._entries.join(neighbour_values, "neighbour")
            .groupBy("row_id")
            .agg(*map(F.expr, agg_exprs))
        )

    @staticmethod
    def _mean_reach(filter_col: str) -> str:
        return f"({MIN_REACHABILITY_DISTANCE} + avg(greatest(distance, radius)) filter (where {filter_col}))"


class _BlockJoin:
    """Joins values to each block's distinct neighbour IDs, then looks up individual entries within the task.

    A block of training rows computes its own rows' values locally, so only values from other blocks are joined.
    """

    def __init__(self, neighbour_lists: DataFrame, n_lists: int, are_new: bool):
        if are_new:
            packed_lists = checkpoint(pack_neighbour_lists(neighbour_lists))
            self._settled = None
        else:
            packed_lists = checkpoint(
                map_blocks(
                    neighbour_lists,
                    _resolve_or_pack_block,
                    f"{PACKED_LISTS_SCHEMA}, {RESOLVED_SCHEMA}",
                )
            )
            self._settled = packed_lists.select(
                F.inline(F.arrays_zip("row_id", *RESOLVED_COLUMNS))
            )
            packed_lists = packed_lists.filter("size(owners) > 0")
        ids_df = (
            packed_lists.withColumn("owners", F.expr("array()::array<bigint>"))
            if are_new
            else packed_lists
        )
        referenced_ids, local_ids = (
            F.flatten(F.collect_list(column))
            for column in (F.array_except("named", "owners"), "owners")
        )
        remote_ids = ids_df.groupBy("block").agg(
            F.array_except(referenced_ids, local_ids).alias("named")
        )
        remote_ids, metrics = checkpoint_measured(
            remote_ids.selectExpr("block", "explode(named) as row_id")
        )
        self._parcels = packed_lists.select("block", "parcel")
        self._foreign = with_join_hint(remote_ids, metrics["rows"])
        self._radii = neighbour_lists.select("row_id", radius().alias("radius"))
        self._tasks = estimate_task_count(neighbour_lists.sparkSession, n_lists)

    def densities(self) -> DataFrame:
        def compute_densities(
            neighbour_lists: Lists, lookup: Lookup
        ) -> dict[str, np.ndarray]:
            return {
                "radius": neighbour_lists.radii(),
                "density": neighbour_lists.densities(
                    lookup("radius", neighbour_lists.radii())
                ),
            }

        computed_df = checkpoint(
            self._apply(self._radii, compute_densities, DENSITY_SCHEMA)
        )
        return self._with_settled(computed_df, "radius", "density")

    def scores(self, densities: DataFrame, as_new: bool) -> DataFrame:
        def compute_scores(
            neighbour_lists: Lists, lookup: Lookup
        ) -> dict[str, np.ndarray]:
            neighbour_radii = lookup("radius", neighbour_lists.radii())
            values = neighbour_radii, lookup(
                "density", neighbour_lists.densities(neighbour_radii)
            )
            score = neighbour_lists.scores(*values, as_new)
            factor = neighbour_lists.scores(*values)
            return {
                "lof_score": score,
                "lof_factor": factor,
                "lof_radius": neighbour_lists.radii(as_new),
            }

        resolved_cols = (
            ("new_score", "factor", "new_radius")
            if as_new
            else ("factor", "factor", "radius")
        )
        return self._with_settled(
            self._apply(densities, compute_scores, SCORE_SCHEMA), *resolved_cols
        )

    def _with_settled(self, computed_df: DataFrame, *values: str) -> DataFrame:
        return (
            computed_df
            if self._settled is None
            else computed_df.union(self._settled.select("row_id", *values))
        )

    def _apply(
        self,
        values: DataFrame,
        compute: Callable[..., dict[str, np.ndarray]],
        schema: str,
    ) -> DataFrame:
        """Call ``compute(neighbour_lists, lookup)`` per block, with a ``Lookup`` over the columns of ``values``."""

        def process_block(packed_lists: pa.Table, remote_values: pa.Table) -> pa.Table:
            tables = map(unpack, packed_lists["parcel"].to_pylist())
            neighbour_lists = Lists.of(
                pa.concat_tables(tables, promote_options="permissive")
            )
            # index_in returns the first match, so a new row never shadows a training row with the same ID.
            ids = pa.array(
                np.r_[remote_values["row_id"].to_numpy(), neighbour_lists.row_ids]
            )
            indices = (
                pc.index_in(neighbour_lists.neighbours.ravel(), ids)
                .to_numpy()
                .reshape(neighbour_lists.neighbours.shape)
            )

            def lookup(name: str, local_values: np.ndarray) -> np.ndarray:
                return np.r_[remote_values[name].to_numpy(), local_values][indices]

            return pa.table(
                {"row_id": neighbour_lists.row_ids, **compute(neighbour_lists, lookup)}
            )

        return cogroup(
            self._parcels,
            values.join(self._foreign, "row_id"),
            ["block"],
            process_block,
            schema,
            self._tasks,
        )


def _resolve_or_pack_block(block: pa.Table) -> pa.Table:
    """Return a single row with results for locally resolvable training rows and packed lists for the rest."""
    neighbour_lists = Lists.of(block)
    indices = pc.index_in(
        neighbour_lists.neighbours.ravel(), pa.array(neighbour_lists.row_ids)
    ).fill_null(-1)
    indices = indices.to_numpy().reshape(neighbour_lists.neighbours.shape)
    has_density = (indices >= 0).all(axis=1)
    is_resolved = has_density & has_density[indices].all(axis=1)
    neighbour_radii = neighbour_lists.radii()[indices]
    densities = neighbour_lists.densities(neighbour_radii)
    values = {
        "row_id": neighbour_lists.row_ids,
        "radius": neighbour_lists.radii(),
        "density": densities,
        "factor": neighbour_lists.scores(neighbour_radii, densities[indices]),
        "new_radius": neighbour_lists.radii(as_new=True),
        "new_score": neighbour_lists.scores(
            neighbour_radii, densities[indices], as_new=True
        ),
    }
    resolved = to_single_row_table(
        **{name: value[is_resolved] for name, value in values.items()}
    )
    return with_columns(
        labelled_parcel(block, ~is_resolved),
        **{name: resolved[name] for name in values},
    )
