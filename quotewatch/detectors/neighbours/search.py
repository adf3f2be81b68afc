"""k-NN search, implemented as a join between query rows and the cells that may contain their neighbours.

Each query first searches its own (local) cell, which gives an upper bound on the distance to its true
neighbours. This resolves most queries, because the bound does not reach the cell boundary. The rest search
only the other (remote) cells within the bound, and the results are merged. This is exact. An approximate search
uses only a fraction of the bound, calibrated on a sample of rows to achieve the target recall.
Remote queries lie outside the cell, so members too far inside to match any of them are pruned before the shuffle.

Distances are Euclidean and rounded to six decimals; ties go to the smaller key. A search returns one neighbour
list per ``row_id``: the ``neighbours`` and their ``distances``, nearest first, and the ``block``, a bounded
batch of nearby rows that were queried together.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewatch.detectors.arrays import (
    feature_matrix,
    flatten_list_column,
    list_column,
    index_within_group,
    with_columns,
)
from quotewatch.detectors.groups import (
    SLICE_ROWS,
    cogroup_in_slices,
    get_schema_ddl,
    map_chunks,
    map_groups,
)
from quotewatch.detectors.neighbours.cells import MEMBER_SCHEMA, Cells
from quotewatch.detectors.neighbours.within_cell import nearest, add_rounding_margin
from quotewatch.detectors.parcels import pack_neighbour_lists, unpack
from quotewatch.detectors.points import Points
from quotewatch.operators.sampling import sampling_hash, hash_to_fraction
from quotewatch.operators.skew import with_join_hint
from quotewatch.session import checkpoint, checkpoint_measured, estimate_task_count

# An isolated row's initial bound may span many cells. Its search radius then grows by this factor each
# pass, tightening the bound along the way, until searching all remaining cells is cheap.
SEARCH_RADIUS_GROWTH = 4
MAX_PASSES = 6

# Up to this many remote queries cost less than an extra pass to prune some of them.
CHEAP_VISITS = 1_000_000

# Above this ratio of members to queries, cells with no queries are filtered out before the shuffle.
MEMBERS_PER_RARE_QUERY = 200

PROBE_ROWS = 500

NEIGHBOUR_LISTS_SCHEMA = "neighbours array<bigint>, distances array<double>"
LOCAL_RESULT_SCHEMA = (
    f"{MEMBER_SCHEMA}, block bigint, step double, {NEIGHBOUR_LISTS_SCHEMA}"
)
REMOTE_RESULT_SCHEMA = (
    f"block bigint, row_id bigint, share double, {NEIGHBOUR_LISTS_SCHEMA}"
)


def radius() -> Column:
    """Return the distance to the farthest neighbour in the list."""
    return F.element_at("distances", -1)


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds the ``k`` nearest training rows in a query's series, either exactly or with a target ``recall``."""

    cells: Cells
    k: int
    recall: float = 1.0

    @classmethod
    def among(cls, points: Points, k: int, recall: float = 1.0) -> Self:
        """Build a search index by partitioning ``points`` into cells."""
        return cls(Cells.build(points, k), k, recall)

    def for_fitted(self, points: Points) -> DataFrame:
        """Return the neighbour lists of the training rows. A row may appear in its own list."""
        if not self.cells.whole:
            return self.for_new(points.frame, points.n_rows)
        k = self.k
        n_tasks = estimate_task_count(points.frame.sparkSession, points.n_rows)
        local_results = map_groups(
            self.cells.members,
            "cell",
            lambda cell: _search_local_cell(cell, cell, k),
            LOCAL_RESULT_SCHEMA,
            n_tasks,
        )
        return self._completed(local_results)

    def for_new(self, rows: DataFrame, n_rows: int) -> DataFrame:
        """Return neighbour lists for at most ``n_rows`` rows with ``row_id``, ``features`` and a fitted ``series``."""
        queries = (
            checkpoint(self.cells.place(rows))
            if n_rows > SLICE_ROWS
            else self.cells.place(rows)
        )
        members = self._members_asked(queries, n_rows)
        return self._completed(
            self._ask_cells(
                queries, members, n_rows, _search_local_cell, LOCAL_RESULT_SCHEMA
            )
        )

    def _members_asked(self, queries: DataFrame, n_queries: int) -> DataFrame:
        """Return a superset of the members of the queried cells."""
        if n_queries * MEMBERS_PER_RARE_QUERY >= self.cells.n_rows:
            return self.cells.members
        queried_cells, metrics = checkpoint_measured(queries.select("cell").distinct())
        return self.cells.members.join(
            with_join_hint(queried_cells, metrics["rows"]), "cell", "left_semi"
        )

    def _members_reached(self, queries: DataFrame, n_queries: int) -> DataFrame:
        """Return a superset of the members within any remote query's ``reach`` (nearly all in high dimensions)."""
        if self.cells.is_wide or self.cells.n_rows <= SLICE_ROWS:
            return self._members_asked(queries, n_queries)
        depths, metrics = checkpoint_measured(
            queries.groupBy("cell").agg(
                add_rounding_margin(F.max("reach")).alias("depth")
            )
        )
        return self.cells.members.join(
            with_join_hint(depths, metrics["rows"]), "cell"
        ).filter("clearance <= depth")

    def _ask_cells(
        self,
        queries: DataFrame,
        members: DataFrame,
        n_queries: int,
        search_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Cogroup queries and members by ``cell`` and call ``search_fn(queries, members, k)`` on each queried cell."""
        members = members.select("cell", "row_id", "features")
        n_members = self.cells.n_rows
        return cogroup_in_slices(
            queries,
            members,
            "cell",
            partial(search_fn, k=self.k),
            schema,
            n_queries,
            n_members,
        )

    def _completed(self, local_results: DataFrame) -> DataFrame:
        """Refine the local results by searching remote cells until all within each row's bound are ``covered``."""
        bound = add_rounding_margin(radius())
        n_cells = self.cells.n_cells
        results, counts = _checkpoint_and_count_unresolved(
            local_results.withColumn("covered", F.lit(0.0)), bound
        )
        if self.recall < 1 and counts["open"]:
            bound *= self._share_of_bound(results, counts["rows"])

        resolved_dfs = []
        query_budget = max(CHEAP_VISITS, 2 * counts["rows"])
        for passes_left in reversed(range(MAX_PASSES)):
            if not counts["open"]:
                break
            search_radius = bound
            if counts["far"] * n_cells > query_budget:
                search_radius = F.least(
                    bound, F.greatest("step", bound / SEARCH_RADIUS_GROWTH**passes_left)
                )
            resolved_dfs.append(results.filter(~_is_unresolved(bound)))
            pending = results.filter(_is_unresolved(bound)).withColumn(
                "horizon", search_radius
            )
            remote_results, n_queries = self._visit(pending, counts["open"])
            pending = pending.withColumns(
                {
                    "covered": F.col("horizon"),
                    "step": F.col("horizon") * SEARCH_RADIUS_GROWTH,
                }
            )
            merged = self._merged(
                pending.drop("horizon"), remote_results, max(counts["open"], n_queries)
            )
            results, counts = _checkpoint_and_count_unresolved(merged, bound)
        return reduce(DataFrame.unionByName, resolved_dfs, results).select(
            "block", "row_id", "neighbours", "distances"
        )

    def _visit(self, pending: DataFrame, n_pending: int) -> tuple[DataFrame, int]:
        """Find the members within each row's radius in every remote cell between ``covered`` and ``horizon``.

        Also returns the estimated number of remote queries. If there could be many, they are counted and
        checkpointed for reuse, unless they have so many features that recomputing them is cheaper.
        """
        query_cols = ["block", "row_id", "features"]
        query_rows = pending.select(
            "series",
            *query_cols,
            F.col("cell").alias("home"),
            radius().alias("reach"),
            "covered",
            "horizon",
        )
        queries = self.cells.within_horizon(query_rows).filter(
            "cell != home and gap >= covered"
        )
        queries = queries.selectExpr(
            "cell", *query_cols, "reach", "gap / horizon as share"
        )
        n_queries = n_pending
        if n_pending > SLICE_ROWS or n_pending * self.cells.usual_visits > CHEAP_VISITS:
            queries, metrics = (
                (queries, {"rows": queries.count()})
                if self.cells.is_wide
                else checkpoint_measured(queries)
            )
            n_queries = metrics["rows"]
        members = self._members_reached(queries, n_queries)
        return (
            self._ask_cells(
                queries, members, n_queries, _search_remote_cell, REMOTE_RESULT_SCHEMA
            ),
            n_queries,
        )

    def _merged(
        self, pending: DataFrame, remote_results: DataFrame, n_lists: int
    ) -> DataFrame:
        """Merge remote results into the pending rows' lists. Within each block, pending rows are sorted first."""
        packed_df = pack_neighbour_lists(pending).selectExpr(
            "block", "parcel", "false as is_answer"
        )
        union_df = packed_df.union(
            pack_neighbour_lists(remote_results.drop("share")).selectExpr(
                "block", "parcel", "true"
            )
        )
        union_df = union_df.repartition(
            estimate_task_count(pending.sparkSession, n_lists), "block"
        )
        sorted_df = union_df.sortWithinPartitions("block", "is_answer")
        return map_chunks(
            sorted_df, partial(_merge_sorted, k=self.k), get_schema_ddl(pending)
        )

    def _share_of_bound(self, results: DataFrame, n_rows: int) -> float:
        """Run an exact search on a sample and return the fraction of the bound needed to achieve ``recall``."""
        is_sampled = hash_to_fraction(sampling_hash(["row_id"])) <= PROBE_ROWS / n_rows
        sample = results.filter(is_sampled).withColumn(
            "horizon", add_rounding_margin(radius())
        )
        remote_results, _ = self._visit(sample, 2 * PROBE_ROWS)
        knn_df = remote_results.select("row_id", "share", "distances").union(
            sample.select("row_id", F.lit(0.0), "distances")
        )
        candidates = knn_df.select(
            "row_id", "share", F.explode("distances").alias("distance")
        )
        rank = F.row_number().over(
            Window.partitionBy("row_id").orderBy("distance", "share")
        )
        true_neighbours = candidates.withColumn("rank", rank).filter(
            F.col("rank") <= self.k
        )
        return true_neighbours.agg(F.percentile("share", self.recall)).first()[0] + 1e-9


def _is_unresolved(bound: Column) -> Column:
    """Return whether an unsearched cell may contain a closer neighbour."""
    return bound > F.greatest("clearance", "covered")


def _checkpoint_and_count_unresolved(
    results: DataFrame, bound: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint and count ``rows`` (total), ``open`` (unresolved) and ``far`` (unresolved, bound above ``step``)."""
    is_unresolved = _is_unresolved(bound)
    return checkpoint_measured(
        results,
        open=F.count_if(is_unresolved),
        far=F.count_if(is_unresolved & (bound > F.col("step"))),
    )


def _search_local_cell(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Add neighbour lists from the queries' own cell, and ``step``, a typical search radius for remote cells."""
    knn_cols, radii = _find_nearest_members(queries, members, k)
    block_id = pc.min(queries["row_id"]).as_py()
    step = SEARCH_RADIUS_GROWTH * np.median(radii)
    return with_columns(
        queries,
        block=np.full(len(radii), block_id),
        step=np.full(len(radii), step),
        **knn_cols,
    )


def _search_remote_cell(
    visitors: pa.Table, members: pa.Table, k: int
) -> pa.Table | None:
    if not members.num_rows:
        return None
    knn_cols, radii = _find_nearest_members(
        visitors, members, k, visitors["reach"].to_numpy()
    )
    return with_columns(
        visitors.select(["block", "row_id", "share"]), **knn_cols
    ).filter(radii >= 0)


def _find_nearest_members(
    queries: pa.Table,
    members: pa.Table,
    k: int,
    max_distances: np.ndarray | None = None,
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return the queries' neighbour lists within one cell, and their radii (-1 for an empty list)."""
    members = members.select(["row_id", "features"]).sort_by("row_id")
    indices, distances = nearest(
        feature_matrix(members), feature_matrix(queries), k, max_distances
    )
    ids = members["row_id"].to_numpy()[indices]
    valid = (
        np.isfinite(distances)
        if max_distances is None
        else distances <= max_distances[:, None]
    )
    lengths = valid.sum(axis=1)
    knn_cols = {
        "neighbours": list_column(ids[valid], lengths),
        "distances": list_column(distances[valid], lengths),
    }
    return knn_cols, distances.max(axis=1, initial=-1, where=valid)


def _merge_sorted(chunks: Iterator[pa.Table], k: int) -> Iterator[pa.Table]:
    """Merge packed neighbour lists sorted by ``block``, one block at a time and incrementally to bound memory."""
    records = (record for chunk in chunks for record in chunk.to_pylist())
    for _, block_records in groupby(records, itemgetter("block")):
        buffer, n_unmerged = [], 0
        for block_record in block_records:
            if n_unmerged > SLICE_ROWS:
                buffer = [_merge_top_k_per_row(buffer, k)]
                n_unmerged = 0
            buffer.append(unpack(block_record["parcel"]))
            n_unmerged += buffer[-1].num_rows
        yield _merge_top_k_per_row(buffer, k)


def _merge_top_k_per_row(tables: list[pa.Table], k: int) -> pa.Table:
    """Keep the first record per ``row_id``, with the ``k`` nearest neighbours across all of its lists."""
    knn = pa.concat_tables(tables, promote_options="permissive").sort_by("row_id")
    row_ids = knn["row_id"].to_numpy()
    is_group_start = np.r_[True, row_ids[1:] != row_ids[:-1]]
    group_ids = np.repeat(
        np.cumsum(is_group_start) - 1,
        pc.list_value_length(knn["neighbours"]).to_numpy(),
    )
    neighbours = flatten_list_column(knn, "neighbours")
    distances = flatten_list_column(knn, "distances")
    top_k_idx = np.lexsort((neighbours, distances, group_ids))[
        index_within_group(group_ids) < k
    ]
    lengths = np.minimum(np.bincount(group_ids), k)
    return with_columns(
        knn.filter(is_group_start),
        neighbours=list_column(neighbours[top_k_idx], lengths),
        distances=list_column(distances[top_k_idx], lengths),
    )
