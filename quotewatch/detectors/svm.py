"""One-class SVM with a Gaussian kernel (Schölkopf et al. 2001): outliers lie outside a smooth decision boundary.

A row's margin is its weighted kernel similarity to the training rows. Its score is the margin at the
decision boundary minus its own, so positive scores are anomalous.

The exact solver processes a whole series in one task. The landmark solver is linear in the series length:

1. A pilot model fitted on a bounded sample approximates the decision boundary and selects landmarks
   that map every row to coordinates in kernel space (the Nyström method).
2. A full pass assigns each row to a bucket by nearest landmark and distance from the pilot boundary.
   Spark sums the counts and coordinates per bucket.
3. The dual problem is solved over the buckets, with all rows in a bucket sharing one weight. Every row
   contributes, and the buckets are finest near the boundary, the only place where the optimal weights vary.

The same pass measures each row's kernel approximation error (``unexplained``). Series that exceed the
tolerance are refitted with more landmarks from a larger sample.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import reduce
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.arrays import (
    to_single_row_table,
    feature_matrix,
    list_column,
    row_blocks,
    row_to_dict,
    with_columns,
)
from quotewatch.detectors.base import Model
from quotewatch.detectors.groups import cogroup
from quotewatch.detectors.kernel import (
    choose_landmarks,
    gaussian_kernel,
    solve_dual,
    solve_exactly,
)
from quotewatch.detectors.model_table import ModelTable
from quotewatch.detectors.points import Points
from quotewatch.detectors.settings import Settings
from quotewatch.operators.features import MIN_VARIANCE, compute_kernel_gammas
from quotewatch.operators.skew import join_lookup

# Solver stopping tolerance on the violation of the optimality conditions, relative to the kernel's range.
ACCURACY = 1e-7

# Floating-point tolerance within which a margin is treated as lying on the decision boundary.
MARGIN_NOISE = 1e-14

# Maximum series length for the exact solver. Large enough to hold every month of the calendar.
EXACT_ROWS = 120_000

PILOT_ROWS = 4000

# (sample size, maximum number of landmarks) for each attempt.
ATTEMPTS = ((4000, 256), (8000, 512), (16_000, 1024))
LANDMARK_ACCURACY = 1e-6

# Rows are bucketed by the nearest of the first REGIONS landmarks, then by margin band.
# Band edges are quantiles of the pilot margins, given here as multiples of nu.
REGIONS = 128
BAND_EDGES = (0.3, 0.6, 0.85, 1.0, 1.15, 1.5, 2.5, 6.0)

BLOCK_ROWS = 512
SUMMARY_CHUNK_BYTES = 32 << 20

SVM_PARAMS_SCHEMA = (
    "series bigint, gamma double, landmarks array<double>, coefficients array<double>,"
    " to_coordinates array<double>, band_edges array<double>, unexplained double"
)
BUCKET_SCHEMA = "series bigint, bucket bigint, totals array<double>"

SvmParams = dict[str, Any]


def _expected_outlier_count(n_rows, nu: float):
    """Return ``nu * n_rows`` (scalar or column), scaled up slightly so rounding error cannot lower its floor."""
    return nu * n_rows * (1 + 1e-15)


def _fit_pilot_model(
    sample: np.ndarray, gamma: float, nu: float, max_landmarks: int
) -> SvmParams:
    """Fit on the first ``PILOT_ROWS`` rows and project the solution onto landmarks chosen from all of ``sample``."""
    points = sample[:PILOT_ROWS]
    weights, _ = solve_exactly(points, gamma, nu, ACCURACY)
    landmark_indices, projection = choose_landmarks(
        sample, gamma, max_landmarks, LANDMARK_ACCURACY
    )
    similarity = gaussian_kernel(points, sample[landmark_indices], gamma)
    coefficients = projection @ (weights @ similarity @ projection)
    return {
        "gamma": gamma,
        "landmarks": sample[landmark_indices],
        "coefficients": coefficients,
        "to_coordinates": projection,
        "band_edges": np.quantile(
            similarity @ coefficients, np.minimum(nu * np.array(BAND_EDGES), 1)
        ),
        "unexplained": 1.0,
    }


def _iter_kernel_blocks(
    machine: SvmParams, features: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row-to-landmark kernel matrix and the margins for each block of rows."""
    landmarks = machine["landmarks"].reshape(-1, features.shape[1])
    for block in row_blocks(len(features), BLOCK_ROWS):
        similarity = gaussian_kernel(features[block], landmarks, machine["gamma"])
        yield similarity, np.einsum("ij,j->i", similarity, machine["coefficients"])


def _compute_margins(machine: SvmParams, features: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [margins for _, margins in _iter_kernel_blocks(machine, features)]
    )


def _aggregate_buckets(
    pilot: SvmParams, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty bucket IDs and their totals: count, pilot margin, approximation error and coordinates."""
    n_landmarks = len(pilot["coefficients"])
    n_bands = len(pilot["band_edges"]) + 1
    totals = np.zeros((REGIONS * n_bands, 3 + n_landmarks))
    for similarity, margins in _iter_kernel_blocks(pilot, features):
        bucket_ids = similarity[:, :REGIONS].argmax(axis=1) * n_bands + np.searchsorted(
            pilot["band_edges"], margins
        )
        coordinates = similarity @ pilot["to_coordinates"].reshape(
            n_landmarks, n_landmarks
        )
        unexplained = 1 - np.einsum("ij,ij->i", coordinates, coordinates)
        row_stats = np.column_stack(
            [np.ones(len(margins)), margins, unexplained, coordinates]
        )
        np.add.at(
            totals.ravel(),
            (
                bucket_ids[:, None] * row_stats.shape[1] + np.arange(row_stats.shape[1])
            ).ravel(),
            row_stats.ravel(),
        )
    non_empty_ids = np.flatnonzero(totals[:, 0])
    return non_empty_ids, totals[non_empty_ids]


def _solve_over_buckets(pilot: SvmParams, totals: np.ndarray, nu: float) -> SvmParams:
    """Solve the dual problem over bucket centroids, capping each weight in proportion to the bucket's row count."""
    row_fractions = totals[:, 0] / totals[:, 0].sum()
    bucket_means = totals / totals[:, :1]
    margins = bucket_means[:, 1]
    unexplained = bucket_means[:, 2]
    centroids = bucket_means[:, 3:]
    variance = row_fractions @ ((centroids - row_fractions @ centroids) ** 2).sum(
        axis=1
    )
    gram = centroids @ centroids.T - 1
    margin_order = np.argsort(margins, kind="stable")
    weights, _ = solve_dual(
        gram.__getitem__,
        row_fractions / nu,
        margin_order,
        max(ACCURACY * variance, 1e-14),
    )
    coefficients = pilot["to_coordinates"].reshape(centroids.shape[1], -1) @ (
        weights @ centroids
    )
    return _build_final_params(
        pilot["gamma"], pilot["landmarks"], coefficients, float(weights @ unexplained)
    )


def _build_final_params(
    gamma: float,
    landmarks: np.ndarray,
    coefficients: np.ndarray,
    unexplained: float = 0.0,
) -> SvmParams:
    unused_fields = dict.fromkeys(("to_coordinates", "band_edges"), np.zeros(0))
    return {
        "gamma": gamma,
        "landmarks": landmarks,
        "coefficients": coefficients,
        "unexplained": unexplained,
        **unused_fields,
    }


def _round_gamma(gamma: float) -> float:
    """Round off the digits that depend on summation order, since they could affect landmark selection."""
    return float(f"{gamma:.10g}")


def _tolerance_error(unexplained: float, settings: Settings) -> ArithmeticError:
    return ArithmeticError(
        f"{ATTEMPTS[-1][1]} landmarks leave {unexplained:.2g} of the kernel unexplained, and svm_tolerance is "
        f"{settings.svm_tolerance}. Use fewer features, the exact solver or a wider tolerance."
    )


def _landmark_margins(
    features: np.ndarray, draws: np.ndarray, gamma: float, settings: Settings
) -> np.ndarray:
    """Run the full landmark solver on a series within a single task and return its margins."""
    shuffled_features = features[np.argsort(draws, kind="stable")]
    nu = settings.contamination
    for sample_size, max_landmarks in ATTEMPTS:
        pilot = _fit_pilot_model(
            shuffled_features[:sample_size], _round_gamma(gamma), nu, max_landmarks
        )
        params = _solve_over_buckets(pilot, _aggregate_buckets(pilot, features)[1], nu)
        if params["unexplained"] <= settings.svm_tolerance:
            return _compute_margins(params, features)
    raise _tolerance_error(params["unexplained"], settings)


def _fit_per_series(
    points: Points, n_rows: int, solve: Callable[[np.ndarray, float], SvmParams]
) -> DataFrame:
    """Fit one SVM per series, using its kernel gamma and the ``n_rows`` rows with the lowest random ``draw``."""

    def fit_series(sample: pa.Table, gamma_row: pa.Table) -> pa.Table:
        sample_features = feature_matrix(
            sample.sort_by([("draw", "ascending"), ("row_id", "ascending")]).slice(
                0, n_rows
            )
        )
        return to_single_row_table(
            series=sample["series"][0].as_py(),
            **solve(sample_features, gamma_row["gamma"][0].as_py()),
        )

    gammas = compute_kernel_gammas(points.frame, F.col("features"), "series")
    return cogroup(
        points.lowest_draws(n_rows),
        gammas,
        ["series"],
        fit_series,
        SVM_PARAMS_SCHEMA,
        points.series_tasks,
    )


def _fit_exact_models(points: Points, nu: float) -> DataFrame:
    if points.largest > EXACT_ROWS:
        raise ValueError(
            f"The exact solver takes {EXACT_ROWS} rows per series, not {points.largest}; use landmarks."
        )

    def solve(rows: np.ndarray, gamma: float) -> SvmParams:
        weights, _ = solve_exactly(rows, gamma, nu, ACCURACY)
        return _build_final_params(gamma, rows[weights > 0], weights[weights > 0])

    return _fit_per_series(points, EXACT_ROWS, solve)


def _fit_landmark_models(
    points: Points, nu: float, sample_size: int, max_landmarks: int
) -> DataFrame:
    """Run one attempt of the distributed landmark solver."""

    def sum_buckets(pilot: SvmParams, rows: pa.Table) -> pa.Table:
        bucket_ids, totals = _aggregate_buckets(pilot, feature_matrix(rows))
        totals_column = list_column(
            totals.ravel(), np.full(len(bucket_ids), totals.shape[1])
        )
        return pa.table(
            {
                "series": np.full(len(bucket_ids), pilot["series"]),
                "bucket": bucket_ids,
                "totals": totals_column,
            }
        )

    def solve(buckets: pa.Table, pilot_row: pa.Table) -> pa.Table:
        pilot = row_to_dict(pilot_row, 0)
        totals = feature_matrix(buckets.sort_by("bucket"), "totals")
        return to_single_row_table(
            series=pilot["series"], **_solve_over_buckets(pilot, totals, nu)
        )

    pilots = _fit_per_series(
        points,
        sample_size,
        lambda sample, gamma: _fit_pilot_model(
            sample, _round_gamma(gamma), nu, max_landmarks
        ),
    )
    pilots = ModelTable(pilots, "series", points.is_single)
    rows = points.frame.select("series", "row_id", "features")
    buckets = (
        pilots.apply(rows, sum_buckets, BUCKET_SCHEMA, SUMMARY_CHUNK_BYTES)
        .groupBy("series", "bucket")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("totals")))).alias(
                "totals"
            )
        )
    )
    return cogroup(
        buckets, pilots.frame, ["series"], solve, SVM_PARAMS_SCHEMA, points.series_tasks
    )


def _add_scores(machine: SvmParams, rows: pa.Table) -> pa.Table:
    margins = _compute_margins(machine, feature_matrix(rows))
    return with_columns(
        rows, svm_score=-margins, svm_gamma=np.full(len(margins), machine["gamma"])
    )


class SvmModel(Model):
    """One SVM per series, defined by a kernel gamma and landmarks whose weighted similarities sum to the margin.

    The score is the negated margin until ``verdict`` is applied. ``svm_weight`` is only populated when ``detect``
    solves each series exactly within a single task.
    """

    cutoff_basis = "svm_score"
    details = ("svm_gamma", "svm_weight")

    def __init__(self, machines: DataFrame, is_single: bool = False, **metrics: Column):
        self._machines = ModelTable(machines, "series", is_single, **metrics)

    @staticmethod
    def score_short_series(
        features: np.ndarray, draws: np.ndarray, settings: Settings
    ) -> dict[str, np.ndarray]:
        variance = features.var()
        gamma = 1.0 if variance < MIN_VARIANCE else 1 / (features.shape[1] * variance)
        if settings.svm_solver == "exact":
            weights, margins = solve_exactly(
                features, gamma, settings.contamination, ACCURACY
            )
        else:
            weights = None
            margins = _landmark_margins(features, draws, gamma, settings)
        boundary_margin = np.sort(margins)[
            int(_expected_outlier_count(len(margins), settings.contamination))
        ]
        return {
            "svm_score": -margins,
            "svm_cutoff": -boundary_margin,
            "svm_gamma": gamma,
            "svm_weight": weights,
        }

    @classmethod
    def fit(cls, points: Points, settings: Settings) -> Self:
        if settings.svm_solver == "exact":
            return cls(
                _fit_exact_models(points, settings.contamination), points.is_single
            )
        accepted_dfs = []
        within_tolerance = F.col("unexplained") <= settings.svm_tolerance
        for attempt in ATTEMPTS:
            params_df = _fit_landmark_models(points, settings.contamination, *attempt)
            model = cls(
                reduce(DataFrame.union, accepted_dfs, params_df),
                points.is_single,
                worst=F.max("unexplained"),
            )
            if (
                max_error := model._machines.measured["worst"]
            ) <= settings.svm_tolerance:
                return model
            fitted_df = model._machines.frame
            accepted_dfs = [fitted_df.filter(within_tolerance)]
            series_to_refit = fitted_df.filter(~within_tolerance).select("series")
            points = replace(
                points,
                frame=join_lookup(
                    points.frame, series_to_refit, ["series"], points.n_series
                ),
            )
        raise _tolerance_error(max_error, settings)

    def score_new(self, rows: DataFrame, n_rows: int) -> DataFrame:
        scored_df = self._machines.extend(
            rows, _add_scores, "svm_score double, svm_gamma double"
        )
        return scored_df.withColumn("svm_weight", F.lit(None).cast("double"))

    def to_tables(self, features: list[str]) -> dict[str, DataFrame]:
        return {
            "machines": self._machines.frame.select(
                "series", "gamma", "landmarks", "coefficients"
            )
        }

    @classmethod
    def from_tables(
        cls, tables: dict[str, DataFrame], features: list[str], settings: Settings
    ) -> Self:
        return cls(tables["machines"])

    @staticmethod
    def cutoff_position(n_rows: Column, contamination: float) -> Column:
        return n_rows - 1 - F.floor(_expected_outlier_count(n_rows, contamination))

    @staticmethod
    def verdict(score: Column, cutoff: Column) -> tuple[Column, Column, Column]:
        anomaly_score = F.when(F.abs(score - cutoff) <= MARGIN_NOISE, 0.0).otherwise(
            score - cutoff
        )
        return anomaly_score, F.when(cutoff.isNotNull(), 0.0), anomaly_score > 0
