"""Local outlier factor (Breunig et al. 2000): outliers have a lower local density than their neighbours.

Fitting runs a k-nearest-neighbour search followed by the two joins in ``densities``. Short series skip both
joins: a single grouped pass fits each series within one task and stores its model in a single row.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.arrays import (
    to_single_row_table,
    feature_matrix,
    row_to_dict,
    with_columns,
)
from quotewatch.detectors.base import Model
from quotewatch.detectors.densities import Lists, join_lists
from quotewatch.detectors.groups import cogroup_in_slices, get_schema_ddl, map_groups
from quotewatch.detectors.neighbours.cells import Cells
from quotewatch.detectors.neighbours.search import NeighbourSearch
from quotewatch.detectors.neighbours.within_cell import nearest
from quotewatch.detectors.points import Points
from quotewatch.detectors.settings import Settings
from quotewatch.operators.skew import join_one_to_one
from quotewatch.session import checkpoint, checkpoint_measured

# A score must exceed this multiple of the cutoff, so floating-point error cannot classify equal scores differently.
CUTOFF_MARGIN = 1.000000001

FITTED_SCHEMA = (
    "series bigint, series_rows bigint, points array<double>, radius array<double>, density array<double>,"
    " row_id array<bigint>, lof_score array<double>, lof_factor array<double>, lof_radius array<double>"
)
FITTED_SCORES = ("row_id", "lof_score", "lof_factor", "lof_radius")
NEW_SCORE_SCHEMA = "lof_score double, lof_radius double"


@dataclass(frozen=True)
class LofModel(Model):
    """A fitted LOF model: the training points with their radius (k-distance) and local reachability density.

    Attributes:
        search: The neighbour search over the rows of long series.
        densities: The ``radius`` and ``density`` of those rows; None if there are no long series.
        short_series: One row per short series, with arrays of its ``points`` and their ``radius`` and ``density``.
        n_short_rows: The number of training rows in short series.
        fitted_scores: The scores of the training rows; None for a loaded model.
    """

    search: NeighbourSearch
    densities: DataFrame | None = None
    short_series: DataFrame | None = None
    n_short_rows: int = 0
    fitted_scores: DataFrame | None = None

    cutoff_basis = "lof_factor"
    details = ("lof_radius",)

    @staticmethod
    def score_short_series(
        features: np.ndarray, draws: np.ndarray, settings: Settings
    ) -> dict[str, np.ndarray]:
        fitted = _fit_series(features, settings)
        cutoff = np.quantile(fitted["lof_factor"], 1 - settings.contamination)
        return {
            "lof_score": fitted["lof_score"],
            "lof_cutoff": cutoff,
            "lof_radius": fitted["lof_radius"],
        }

    @classmethod
    def fit(cls, points: Points, settings: Settings) -> Self:
        short_points, long_points = points.by_length(settings.short_series_rows)
        model = cls(
            NeighbourSearch.among(long_points, settings.neighbours + 1, settings.recall)
        )
        score_dfs = []
        if long_points.n_rows:
            joined = join_lists(
                model.search.for_fitted(long_points),
                long_points.n_rows,
                long_points.n_rows,
            )
            model = replace(model, densities=joined.densities())
            score_dfs.append(joined.scores(model.densities, as_new=settings.novelty))
        if short_points.n_rows:
            fitted_df = _fit_each_series(short_points, settings)
            model = replace(
                model,
                short_series=fitted_df.drop(*FITTED_SCORES),
                n_short_rows=short_points.n_rows,
            )
            score_dfs.append(fitted_df.select(F.inline(F.arrays_zip(*FITTED_SCORES))))
        return replace(model, fitted_scores=reduce(DataFrame.unionByName, score_dfs))

    def score_fitted(self, rows: DataFrame, n_rows: int) -> DataFrame:
        return join_one_to_one(rows, self.fitted_scores, "row_id", n_rows)

    def score_new(self, rows: DataFrame, n_rows: int) -> DataFrame:
        if self.short_series is None:
            return self._score_in_long_series(rows, n_rows)
        score_fn = partial(_add_scores, k=self.search.k)
        schema = f"{get_schema_ddl(rows)}, {NEW_SCORE_SCHEMA}"
        scored = cogroup_in_slices(
            rows,
            self.short_series,
            "series",
            score_fn,
            schema,
            n_rows,
            self.n_short_rows,
        )
        if self.densities is None:
            return scored
        scored, counts = checkpoint_measured(
            scored, unscored=F.count_if(F.isnull("lof_score"))
        )
        if not counts["unscored"]:
            return scored
        long_df = self._score_in_long_series(
            scored.filter("lof_score is null").select(rows.columns), counts["unscored"]
        )
        return scored.filter("lof_score is not null").unionByName(long_df)

    def _score_in_long_series(self, rows: DataFrame, n_rows: int) -> DataFrame:
        joined = join_lists(
            self.search.for_new(rows, n_rows),
            n_rows,
            self.search.cells.n_rows,
            are_new=True,
        )
        scores = joined.scores(self.densities, as_new=True)
        return join_one_to_one(rows, scores.drop("lof_factor"), "row_id", n_rows)

    def to_tables(self, features: list[str]) -> dict[str, DataFrame]:
        tables = {
            "densities": self.densities,
            "short_series": self.short_series,
            **self.search.cells.to_tables(),
        }
        return {name: table for name, table in tables.items() if table is not None}

    @classmethod
    def from_tables(
        cls, tables: dict[str, DataFrame], features: list[str], settings: Settings
    ) -> Self:
        densities = tables.get("densities")
        short_series = tables.get("short_series")
        cells = Cells.from_tables(tables, 0 if densities is None else densities.count())
        n_short_rows = (
            0
            if short_series is None
            else short_series.agg(F.sum("series_rows")).first()[0]
        )
        return cls(
            NeighbourSearch(cells, settings.neighbours + 1, settings.recall),
            densities,
            short_series,
            n_short_rows,
        )

    @staticmethod
    def verdict(score: Column, cutoff: Column) -> tuple[Column, Column, Column]:
        return score, cutoff, score > CUTOFF_MARGIN * cutoff


def _fit_series(features: np.ndarray, settings: Settings) -> dict[str, np.ndarray]:
    """Compute the radii, densities and scores of one series. ``features`` must be sorted by key."""
    knn = Lists(
        np.arange(len(features)), *nearest(features, features, settings.neighbours + 1)
    )
    neighbour_radii = knn.radii()[knn.neighbours]
    densities = knn.densities(neighbour_radii)
    neighbour_stats = neighbour_radii, densities[knn.neighbours]
    factors = knn.scores(*neighbour_stats)
    return {
        "radius": knn.radii(),
        "density": densities,
        "lof_score": (
            knn.scores(*neighbour_stats, as_new=True) if settings.novelty else factors
        ),
        "lof_factor": factors,
        "lof_radius": knn.radii(settings.novelty),
    }


def _fit_each_series(short_points: Points, settings: Settings) -> DataFrame:
    def fit_group(series: pa.Table) -> pa.Table:
        series = series.sort_by("row_id")
        points = feature_matrix(series)
        row_ids = series["row_id"].to_numpy()
        series_id = series["series"][0].as_py()
        fitted = _fit_series(points, settings)
        return to_single_row_table(
            series=series_id,
            series_rows=len(points),
            points=points,
            row_id=row_ids,
            **fitted,
        )

    rows = short_points.frame.select("series", "row_id", "features")
    return checkpoint(
        map_groups(rows, "series", fit_group, FITTED_SCHEMA, short_points.series_tasks)
    )


def _add_scores(rows: pa.Table, short_series: pa.Table, k: int) -> pa.Table:
    """Score new rows against their short-series model. Scores are null if the series has no such model."""
    if not short_series.num_rows:
        return with_columns(
            rows, lof_score=pa.nulls(rows.num_rows), lof_radius=pa.nulls(rows.num_rows)
        )
    model = row_to_dict(short_series, 0)
    queries = feature_matrix(rows)
    knn = Lists(
        np.arange(len(queries)),
        *nearest(model["points"].reshape(-1, queries.shape[1]), queries, k),
    )
    scores = knn.scores(
        model["radius"][knn.neighbours], model["density"][knn.neighbours], as_new=True
    )
    return with_columns(rows, lof_score=scores, lof_radius=knn.radii(as_new=True))
