"""Run the anomaly detectors on a DataFrame, either in one call or as separate fit and score steps.

Results keep every input column and add, per method, ``<prefix>_score`` (higher is more anomalous),
``<prefix>_cutoff`` and the 0/1 label ``<prefix>_anomaly``, with the prefixes ``forest``, ``lof`` and ``svm``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.arrays import feature_matrix
from quotewatch.detectors.base import Model
from quotewatch.detectors.forest import ForestModel
from quotewatch.detectors.groups import get_schema_ddl, map_groups
from quotewatch.detectors.lof import LofModel
from quotewatch.detectors.points import (
    MIN_ROWS,
    Points,
    feature_columns,
    feature_rows,
    key_as_row_id,
    refuse_repeated_keys,
    series_key,
    with_row_ids,
)
from quotewatch.detectors.settings import DEFAULT_SETTINGS, PREFIXES, Settings
from quotewatch.detectors.svm import SvmModel
from quotewatch.functions.names import quoted
from quotewatch.operators.features import FeaturePreprocessor, get_numeric_features
from quotewatch.operators.quantiles import order_statistic
from quotewatch.operators.skew import join_lookup, add_summary_literals
from quotewatch.session import (
    checkpoint,
    checkpoint_measured,
    run_concurrently,
    estimate_task_count,
)

# The local outlier factor comes first because it scans its input more than once; the others are single-pass maps.
MODELS: dict[str, type[Model]] = {
    "lof": LofModel,
    "isolation_forest": ForestModel,
    "ocsvm": SvmModel,
}


@dataclass(frozen=True)
class FittedDetector:
    """Fitted models and cutoffs for scoring new rows without refitting.

    Attributes:
        features: The feature columns used for fitting.
        by: The grouping columns that identify a series; empty for a single global model.
        settings: The parameters used for fitting.
        models: The fitted models, keyed by method; empty if no series was long enough.
        cutoffs: One row per fitted ``series``, with its ``series_key`` and each method's cutoff.
        n_series: The number of fitted series.
        preparation: The preprocessor that derives the features from raw rows, if they are imputed or scaled.
    """

    features: list[str]
    by: list[str]
    settings: Settings
    models: dict[str, Model]
    cutoffs: DataFrame
    n_series: int
    preparation: FeaturePreprocessor | None = None

    def score(self, df: DataFrame) -> DataFrame:
        """Score the valid rows of ``df``. Rows of a series without a model are kept, with null results.

        Raises:
            ValueError: If ``df`` is missing a column used for fitting.
        """
        return _label_anomalies(self._unlabelled(df), self.settings)

    def _unlabelled(self, df: DataFrame) -> DataFrame:
        required_cols = [*self.by, *(self.preparation or self).features]
        if missing := [
            name
            for name in required_cols
            if name.lower() not in map(str.lower, df.columns)
        ]:
            raise ValueError(f"The rows to score lack the columns {missing}.")
        df = self.preparation.apply(df) if self.preparation else df
        rows, n_rows = with_row_ids(feature_rows(df, (), self.features, self.settings))
        rows = self._with_cutoffs(rows)
        null_cols = [
            F.lit(None).cast("double").alias(name)
            for name in _raw_columns(self.settings)
        ]
        unmatched_df = rows.filter("series is null").select("source", *null_cols)
        if not self.models or not n_rows:
            return unmatched_df
        scored_df = rows.filter("series is not null")
        for model in self.models.values():
            scored_df = model.score_new(scored_df, n_rows)
        return scored_df.select(unmatched_df.columns).union(unmatched_df)

    def _with_cutoffs(self, rows: DataFrame) -> DataFrame:
        if not self.by:
            return add_summary_literals(rows, self.cutoffs)
        return join_lookup(
            rows.select("*", series_key(self.by)),
            self.cutoffs,
            ["series_key"],
            self.n_series,
            "left",
        )


def fit(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str] | None = None,
    by: Sequence[str] = (),
    settings: Settings = DEFAULT_SETTINGS,
) -> FittedDetector:
    """Fit models and cutoffs for scoring new rows later. Takes the same arguments as ``detect``."""
    features = list(features or get_numeric_features(df, exclude=by))
    points = Points.of(feature_rows(df, key, features, settings), key, by)
    return _fit_detectors(points, features, by, settings, [settings.contamination])[0]


def score_by_contamination(
    train_df: DataFrame,
    test_df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    by: Sequence[str],
    settings: Settings,
    contaminations: Sequence[float],
) -> list[tuple[float, DataFrame]]:
    """Fit on ``train_df`` and label ``test_df`` at each contamination rate; each result covers a subset of the methods.

    Only the one-class SVM is refitted for each rate. The other methods score once and only recompute their cutoffs.
    """
    points = Points.of(feature_rows(train_df, key, features, settings), key, by)

    def fit_and_label(
        methods: list[str], rates: Sequence[float]
    ) -> list[tuple[float, DataFrame]]:
        run_settings = replace(settings, methods=tuple(methods), contamination=rates[0])
        detectors = _fit_detectors(points, features, by, run_settings, rates)
        scores = checkpoint(
            detectors[0]._unlabelled(test_df).drop(*detectors[0].cutoffs.columns)
        )
        return [
            (rate, _label_anomalies(detector._with_cutoffs(scores), run_settings))
            for rate, detector in zip(rates, detectors)
        ]

    jobs = [
        partial(fit_and_label, ["ocsvm"], [rate])
        for rate in contaminations
        if "ocsvm" in settings.methods
    ]
    if other_methods := [method for method in settings.methods if method != "ocsvm"]:
        jobs.append(partial(fit_and_label, other_methods, contaminations))
    return [
        result
        for results in run_concurrently(train_df.sparkSession, jobs)
        for result in results
    ]


def _fit_detectors(
    points: Points,
    features: Sequence[str],
    by: Sequence[str],
    settings: Settings,
    contaminations: Sequence[float],
) -> list[FittedDetector]:
    """Fit the models once and return one detector per contamination rate, each with its own cutoffs."""
    (models, scored_df), detectors = _fit_distributed(points, settings, carried=[]), []
    for contamination in contaminations:
        cutoffs = _compute_cutoffs(
            scored_df, settings.methods, contamination, points.largest
        )
        cutoffs = checkpoint(points.series.join(cutoffs, "series") if by else cutoffs)
        detectors.append(
            FittedDetector(
                list(features), list(by), settings, models, cutoffs, points.n_series
            )
        )
    return detectors


def detect(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str] | None = None,
    by: Sequence[str] = (),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit on a DataFrame and score the same rows.

    Rows with a non-finite feature, and series with fewer than two remaining rows, are dropped.

    Args:
        df: The input rows.
        key: Columns that uniquely identify a row across all series. They break ties and seed the sampling,
            so that results do not depend on row order or partitioning.
        features: The numeric columns to use; by default all except identifiers.
        by: Grouping columns. Fits one model per group instead of a single global model.
        settings: The methods and their parameters.
    """
    features = list(features or get_numeric_features(df, exclude=by))
    rows = feature_rows(df, key, features, settings)
    if by:
        return _label_anomalies(
            _score_each_series(rows, key, features, by, settings), settings
        )
    return _label_anomalies(_score_long_series(rows, key, by, settings), settings)


def _raw_columns(settings: Settings) -> list[str]:
    """Return the names of the models' output columns, before labelling."""
    return [
        name
        for method in settings.methods
        for name in (
            f"{PREFIXES[method]}_score",
            f"{PREFIXES[method]}_cutoff",
            *MODELS[method].details,
        )
    ]


def _label_anomalies(scored_df: DataFrame, settings: Settings) -> DataFrame:
    """Flatten the ``source`` struct and append each method's score, cutoff, anomaly label and detail columns."""
    result_cols = []
    for method in settings.methods:
        prefix, model = PREFIXES[method], MODELS[method]
        score, cutoff, is_anomaly = model.verdict(
            F.col(f"{prefix}_score"), F.col(f"{prefix}_cutoff")
        )
        result_cols += [
            score.alias(f"{prefix}_score"),
            cutoff.alias(f"{prefix}_cutoff"),
        ]
        result_cols += [
            is_anomaly.cast("int").alias(f"{prefix}_anomaly"),
            *model.details,
        ]
    return scored_df.select("source.*", *result_cols)


def _score_each_series(
    rows: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    by: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Count the rows per series, then score each short series within one task and the long series across tasks."""
    rows, row_id, length = (
        checkpoint(rows.select("*", series_key(by))),
        key_as_row_id(rows, key),
        F.col("series_rows"),
    )
    is_long = length > settings.short_series_rows
    series_id_cols = [] if row_id is None else [F.min(row_id).alias("series")]
    count_series_rows = partial(
        checkpoint_measured,
        rows.groupBy("series_key").agg(
            *series_id_cols, F.count("*").alias("series_rows")
        ),
        long=F.count_if(is_long),
        long_rows=F.sum(F.when(is_long, length)),
        short_rows=F.sum(F.when(~is_long, length)),
        largest=F.max(length),
    )
    (lengths, metrics), _ = run_concurrently(
        rows.sparkSession, [count_series_rows, partial(refuse_repeated_keys, rows, key)]
    )
    n_short = metrics["short_rows"] or 0
    score_short = partial(
        _score_short_series,
        key=key,
        features=features,
        by=by,
        n_rows=n_short,
        settings=settings,
    )
    if not metrics["long"]:
        return score_short(rows)
    joined_df = join_lookup(
        rows, lengths.filter(is_long), ["series_key"], metrics["long"], "left"
    )

    def score_long() -> DataFrame:
        long_rows = joined_df.filter(length.isNotNull()).drop("series_key")
        if row_id is None:
            return _score_long_series(long_rows.drop("series_rows"), key, by, settings)
        points_df = checkpoint(long_rows.withColumn("row_id", row_id))
        series_df = lengths.filter(is_long).drop("series_rows")
        counts = (
            metrics["long_rows"],
            metrics["long"],
            metrics["largest"],
            settings.short_series_rows + 1,
        )
        return _score_points(Points(points_df, series_df, *counts), settings)

    short_rows = joined_df.filter(length.isNull()).select(rows.columns)
    return DataFrame.union(
        *run_concurrently(
            rows.sparkSession, [lambda: checkpoint(score_short(short_rows)), score_long]
        )
    )


def _score_short_series(
    rows: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    by: Sequence[str],
    n_rows: int,
    settings: Settings,
) -> DataFrame:
    """Fit and score series known to be short with a single shuffle, one series at a time in each task.

    Only the source columns are shuffled: the features duplicate them, and the random sampling keys do not compress.
    """
    scorers = [MODELS[method].score_short_series for method in settings.methods]
    result_cols = _raw_columns(settings)
    schema = ", ".join(
        [
            get_schema_ddl(rows.select("source")),
            *[f"{name} double" for name in result_cols],
        ]
    )
    sort_keys = [(pc.field("source", name), "ascending") for name in key]

    def score_series(series: pa.Table) -> pa.Table | None:
        if series.num_rows < MIN_ROWS:
            return None
        series = series.sort_by(sort_keys, null_placement="at_start")
        points = feature_matrix(series)
        sampling_keys = series["draw"].to_numpy()
        results = {}
        for scorer in scorers:
            results.update(scorer(points, sampling_keys, settings))
        return pa.table(
            {
                "source": series["source"],
                **{
                    name: np.full(len(sampling_keys), results[name])
                    for name in result_cols
                },
            }
        )

    n_tasks = estimate_task_count(rows.sparkSession, n_rows)
    derived_cols = feature_columns(key, features, settings)
    return map_groups(
        rows.select("source.*"),
        list(map(quoted, by)),
        score_series,
        schema,
        n_tasks,
        derived_cols,
    )


def _score_long_series(
    rows: DataFrame, key: Sequence[str], by: Sequence[str], settings: Settings
) -> DataFrame:
    """Run distributed fitting and scoring on series of any length, or on all rows as a single series."""
    return _score_points(Points.of(rows, key, by), settings)


def _score_points(points: Points, settings: Settings) -> DataFrame:
    _, scored_df = _fit_distributed(points, settings, carried=["source"])
    cutoffs = _compute_cutoffs(
        scored_df, settings.methods, settings.contamination, points.largest
    )
    is_global = points.series is None
    joined_df = (
        add_summary_literals(scored_df, cutoffs)
        if is_global
        else join_lookup(scored_df, cutoffs, ["series"], points.n_series)
    )
    return joined_df.select("source", *_raw_columns(settings))


def _fit_distributed(
    points: Points, settings: Settings, carried: list[str]
) -> tuple[dict[str, Model], DataFrame]:
    """Return the fitted models and the training scores, passing through the ``carried`` columns."""
    methods = [method for method in MODELS if method in settings.methods]
    scored_df = points.frame.select(*carried, "series", "row_id", "features")
    if points.n_rows:
        fit_jobs = [partial(MODELS[method].fit, points, settings) for method in methods]
        models = dict(zip(methods, run_concurrently(scored_df.sparkSession, fit_jobs)))
        for model in models.values():
            scored_df = model.score_fitted(scored_df, points.n_rows)
        scored_df = checkpoint(scored_df.drop("row_id", "features"))
    else:
        result_cols = {
            *_raw_columns(settings),
            *(MODELS[method].cutoff_basis for method in methods),
        }
        models = {}
        scored_df = scored_df.withColumns(
            {
                name: F.lit(None).cast("double")
                for name in result_cols
                if not name.endswith("cutoff")
            }
        )
    return models, scored_df


def _compute_cutoffs(
    scored_df: DataFrame, methods: Sequence[str], contamination: float, largest: int
) -> DataFrame:
    """Compute exact cutoffs per series, sharing the passes over the data across all methods."""

    def when_method(method: str, value: Column) -> Column:
        return F.when(F.col("basis") == MODELS[method].cutoff_basis, value)

    def cutoff_position(n_rows: Column) -> Column:
        return F.coalesce(
            *[
                when_method(m, MODELS[m].cutoff_position(n_rows, contamination))
                for m in methods
            ]
        )

    unpivoted_df = scored_df.unpivot(
        "series", [MODELS[method].cutoff_basis for method in methods], "basis", "cutoff"
    )
    cutoffs = order_statistic(
        unpivoted_df, "cutoff", cutoff_position, ["series", "basis"], largest
    )
    return cutoffs.groupBy("series").agg(
        *[
            F.max(when_method(method, F.col("cutoff"))).alias(
                f"{PREFIXES[method]}_cutoff"
            )
            for method in methods
        ]
    )
