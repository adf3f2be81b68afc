"""Partition each series' feature space into cells of bounded size, and assign rows to them.

Each series starts as one cell. An oversized cell is split into up to a few hundred smaller ones based on a
sample. This repeats until no cell is oversized, so the number of levels is logarithmic in the data size.
Each cell uses the ``row_id`` of one of its rows as its ID, which keeps IDs unique.
"""

from dataclasses import dataclass
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewatch.detectors.arrays import (
    to_single_row_table,
    feature_matrix,
    list_column,
    with_columns,
)
from quotewatch.detectors.groups import map_groups
from quotewatch.detectors.model_table import ModelTable
from quotewatch.detectors.neighbours.centres import Centres, gather_around_centres
from quotewatch.detectors.neighbours.kdtree import (
    NARROW_FEATURES,
    KdTree,
    cut_into_leaves,
)
from quotewatch.detectors.points import Points
from quotewatch.operators.sampling import sampling_hash, hash_to_fraction
from quotewatch.operators.skew import join_lookup
from quotewatch.session import checkpoint, checkpoint_measured, estimate_task_count

# The target cell size is chosen within this range to keep all cores busy. Oversized cells are split again.
SMALL_CELL_ROWS = 1_000
LARGE_CELL_ROWS = 25_000
CROWDED_CELL_ROWS = 50_000

CUTS_PER_CELL = 400
SAMPLES_PER_SPLIT = 128

# Each level draws a new sample. If this many levels fail to shrink the largest cell, treat it as unsplittable.
MAX_STALLED_LEVELS = 3

# If a level shrinks the largest cell by less than this factor, that cell may consist of duplicate points.
MIN_SIZE_REDUCTION = 50

# Approximate number of other k-d tree cells to search for a row near its own cell's boundary.
ADJACENT_BOXES = 4

MEMBER_SCHEMA = "series bigint, cell bigint, row_id bigint, features array<double>, clearance double"
SPLITS_SCHEMA = (
    "cell bigint, axis array<bigint>, cut array<double>, low array<double>, high array<double>,"
    " child array<bigint>, centres array<double>, cells array<bigint>"
)


@dataclass(frozen=True)
class Cells:
    """Training rows, spatially partitioned into cells.

    Attributes:
        members: ``series``, ``cell``, ``row_id``, ``features`` and ``clearance``, the distance to the cell boundary.
        levels: One table per level, holding the splits of every cell that was split at that level.
        n_rows: The number of training rows.
        whole: Whether ``members`` contains every training row. Omitted rows are duplicates of a member: they are
            still queried and scored, but lose every tie-break and so are never returned as neighbours.
    """

    members: DataFrame
    levels: list[ModelTable]
    n_rows: int
    whole: bool

    @classmethod
    def build(cls, points: Points, k: int) -> Self:
        """Partition ``points`` for k-NN search. Every cell of a split series has at least ``k`` rows."""
        cores = points.frame.sparkSession.sparkContext.defaultParallelism
        target = max(
            min(points.n_rows // (3 * cores), LARGE_CELL_ROWS), SMALL_CELL_ROWS, 4 * k
        )
        rows = _assign_root_cells(points.frame, "series_rows as cell_rows")
        levels = []
        has_all_rows = True
        largest_size = points.largest
        limit = 2 * target
        stalled_levels = 0
        while largest_size > limit:
            if stalled_levels == MAX_STALLED_LEVELS:
                raise ArithmeticError(
                    f"A cell of {largest_size} rows cannot be cut into cells that fit a task."
                )
            n_tasks = (
                estimate_task_count(
                    rows.sparkSession, points.n_rows // SAMPLES_PER_SPLIT
                )
                if levels
                else points.series_tasks
            )
            splits = _compute_splits(
                rows.filter(f"cell_rows > {limit}"), len(levels), target, k, n_tasks
            )
            levels.append(
                ModelTable(splits, "cell", is_single=points.is_single and not levels)
            )
            rows = checkpoint(
                levels[-1].extend(rows.drop("cell_rows"), _assign_child_cells)
            )
            previous_size = largest_size
            limit = max(limit, CROWDED_CELL_ROWS)
            if largest_size > limit:
                rows, largest_size = _with_oversized_cell_counts(rows, limit)
            if has_all_rows and largest_size > max(
                limit, previous_size // MIN_SIZE_REDUCTION
            ):
                rows, has_all_rows = _without_spare_copies(
                    rows, k, most_copies=limit // 2
                )
                if not has_all_rows:
                    rows, largest_size = _with_oversized_cell_counts(
                        checkpoint(rows.drop("cell_rows")), limit
                    )
            stalled_levels += largest_size == previous_size
        return cls(rows.drop("cell_rows"), levels, points.n_rows, has_all_rows)

    @property
    def n_cells(self) -> int:
        """The number of cells created by splitting."""
        return sum(level.lengths["cells"] for level in self.levels)

    @property
    def is_wide(self) -> bool:
        """Whether the data is high-dimensional and was therefore partitioned by k-means centroids."""
        return any(level.lengths["centres"] for level in self.levels)

    @property
    def usual_visits(self) -> int:
        """Estimated number of other cells to search for a boundary row: a few for k-d trees, most for k-means."""
        return self.n_cells if self.is_wide else min(self.n_cells, ADJACENT_BOXES)

    def place(self, rows: DataFrame) -> DataFrame:
        """Assign rows of any fitted series to cells, returning the same schema as ``members``."""
        rows = _assign_root_cells(rows)
        for level in self.levels:
            rows = level.extend(rows, _assign_child_cells)
        return rows

    def within_horizon(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one per ``cell`` of its series whose distance (``gap``) is below its ``horizon``."""
        input_cols = rows.columns
        rows = rows.selectExpr("*", "series as cell", "0D as gap")
        for level in self.levels:
            rows = level.extend(
                rows, _add_candidate_cells, "cells array<bigint>", "gaps array<double>"
            )
            rows = rows.selectExpr(
                *input_cols, "inline(arrays_zip(cells, gaps)) as (cell, gap)"
            )
        return rows

    def to_tables(self) -> dict[str, DataFrame]:
        """Return the tables to save."""
        return {
            "members": self.members,
            **{f"cuts_{depth}": level.frame for depth, level in enumerate(self.levels)},
        }

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame], n_rows: int) -> Self:
        """Rebuild the cells of ``n_rows`` training rows from their saved tables."""
        n_levels = sum(name.startswith("cuts_") for name in tables)
        levels = [
            ModelTable(tables[f"cuts_{depth}"], "cell") for depth in range(n_levels)
        ]
        return cls(tables["members"], levels, n_rows, whole=False)


def _assign_root_cells(rows: DataFrame, *extra: str) -> DataFrame:
    return rows.selectExpr(
        "series",
        "series as cell",
        "row_id",
        "features",
        "double('Infinity') as clearance",
        *extra,
    )


def _compute_splits(
    oversized_df: DataFrame, level: int, target: int, k: int, n_tasks: int
) -> DataFrame:
    """Compute the splits of each oversized cell from a sample of bounded size."""
    samples_per_leaf = max(SAMPLES_PER_SPLIT, 4 * k)
    sample_rate = samples_per_leaf * F.least(
        F.lit(1 / target), CUTS_PER_CELL / F.col("cell_rows")
    )

    def split_cell(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("row_id")
        points = feature_matrix(sample)
        fit_partitioner = (
            cut_into_leaves
            if points.shape[1] <= NARROW_FEATURES
            else gather_around_centres
        )
        partitioner, leaves = fit_partitioner(points, samples_per_leaf, fewest=k)
        fields = (
            dict.fromkeys(KdTree._fields + Centres._fields, np.zeros(0))
            | partitioner._asdict()
        )
        cell_ids = sample["row_id"].to_numpy()[[leaf[0] for leaf in leaves]]
        return to_single_row_table(
            cell=sample["cell"][0].as_py(), **fields, cells=cell_ids
        )

    samples = oversized_df.filter(
        hash_to_fraction(sampling_hash(["row_id"], seed=level)) <= sample_rate
    ).select("cell", "row_id", "features")
    return map_groups(samples, "cell", split_cell, SPLITS_SCHEMA, n_tasks)


def _with_oversized_cell_counts(rows: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Add ``cell_rows`` to the rows of cells larger than ``limit``, and return the largest such size."""
    cell_sizes = (
        rows.groupBy("cell")
        .agg(F.count("*").alias("cell_rows"))
        .filter(f"cell_rows > {limit}")
    )
    cell_sizes, metrics = checkpoint_measured(cell_sizes, largest=F.max("cell_rows"))
    if not metrics["rows"]:
        return rows, 0
    return (
        join_lookup(rows, cell_sizes, ["cell"], metrics["rows"], "left"),
        metrics["largest"],
    )


def _without_spare_copies(
    rows: DataFrame, k: int, most_copies: int
) -> tuple[DataFrame, bool]:
    """Keep only the first ``k`` rows of each point that occurs more than ``most_copies`` times.

    No split can separate duplicate points. Also returns whether all rows were kept. Spark applies the window
    limit before the shuffle too, so no single task receives all duplicates of a point.
    """
    rows = rows.withColumn("point", F.xxhash64("cell", "features"))
    counts = (
        rows.filter("cell_rows is not null")
        .groupBy("point")
        .agg(F.count("*").alias("copies"))
    )
    frequent_points, metrics = checkpoint_measured(
        counts.filter(f"copies > {most_copies}")
    )
    if not metrics["rows"]:
        return rows.drop("point"), True
    rows = join_lookup(rows, frequent_points, ["point"], metrics["rows"], "left").drop(
        "point"
    )
    rank = F.row_number().over(Window.partitionBy("cell", "features").orderBy("row_id"))
    capped_df = (
        rows.filter("copies is not null")
        .withColumn("copy", rank)
        .filter(f"copy <= {k}")
        .drop("copy")
    )
    return capped_df.unionByName(rows.filter("copies is null")).drop("copies"), False


def _build_partitioner(cuts: dict[str, Any]) -> KdTree | Centres:
    partitioner_cls = Centres if len(cuts["centres"]) else KdTree
    return partitioner_cls(*(cuts[name] for name in partitioner_cls._fields))


def _assign_child_cells(cuts: dict[str, Any] | None, rows: pa.Table) -> pa.Table:
    if cuts is None:
        return rows
    leaf, clearance = _build_partitioner(cuts).locate(feature_matrix(rows))
    return with_columns(
        rows,
        cell=cuts["cells"][leaf],
        clearance=np.minimum(clearance, rows["clearance"].to_numpy()),
    )


def _add_candidate_cells(cuts: dict[str, Any] | None, rows: pa.Table) -> pa.Table:
    row_idx = np.arange(rows.num_rows)
    cells = rows["cell"].to_numpy()
    gaps = rows["gap"].to_numpy()
    if cuts is not None:
        row_idx, leaf, leaf_gaps = _build_partitioner(cuts).leaves_within(
            feature_matrix(rows), rows["horizon"].to_numpy()
        )
        cells = cuts["cells"][leaf]
        gaps = np.maximum(gaps[row_idx], leaf_gaps)
    lengths = np.bincount(row_idx, minlength=rows.num_rows)
    return with_columns(
        rows, cells=list_column(cells, lengths), gaps=list_column(gaps, lengths)
    )
