"""General-purpose anomaly detection: preprocess and score the rows of any table."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.detect import FittedDetector, detect, fit
from quotewatch.detectors.settings import DEFAULT_SETTINGS, FOREST, Settings
from quotewatch.functions.names import column, result_name
from quotewatch.operators.features import (
    FeaturePreprocessor,
    missing_count,
    get_numeric_features,
    filter_finite_rows,
)
from quotewatch.operators.sampling import add_row_index, sample_rows
from quotewatch.operators.skew import with_join_hint
from quotewatch.session import checkpoint, checkpoint_measured

log = logging.getLogger(__name__)


def detect_table(
    table: DataFrame,
    key: Sequence[str] = (),
    features: Sequence[str] | None = None,
    *,
    by: Sequence[str] = (),
    null_policy: str = "drop",
    scale: bool = False,
    sample_size: int | None = None,
    settings: Settings = FOREST,
) -> DataFrame:
    """Preprocess a table and score its rows for anomalies.

    Args:
        table: Input DataFrame.
        key: Columns that uniquely identify a row across the table. If empty, a ``row_no`` surrogate key is
            generated in feature order, so scores do not depend on the physical row order.
        features: Feature columns. Defaults to all numeric columns except identifiers.
        by: Grouping columns. One model is fitted per group.
        null_policy: ``drop`` rows with a missing feature, or impute with the feature's ``mean`` or ``zero``.
        scale: Standardise to z-scores, added as ``z_<feature>``, so that no feature's scale dominates the distances.
        sample_size: Fit on a sample of this many rows, flagged by ``in_sample``. All rows are still scored,
            but a series with fewer than two sampled rows gets null results.
        settings: Detection methods and their parameters. Defaults to an isolation forest.
    """
    features = list(features or get_numeric_features(table, exclude=by))
    if null_policy != "drop":
        table, metrics = checkpoint_measured(
            table, values=F.sum(missing_count(features))
        )
        log.info(
            "Filling %d missing values in %d rows (%s)",
            metrics["values"] or 0,
            metrics["rows"],
            null_policy,
        )
    preprocessor = FeaturePreprocessor.learn(table, features, null_policy, scale)
    df, key = _ensure_key(preprocessor.apply(table), key, [*by, *features])
    if sample_size is None:
        return detect(df, key, preprocessor.prepared, by, settings)

    df = checkpoint(df)
    sample_df = _sample(df, key, [*by, *preprocessor.prepared], sample_size, settings)
    detector = fit(sample_df, key, preprocessor.prepared, by, settings)
    scored_df = detector.score(with_sample_flag(df, sample_df, key, sample_size))
    return scored_df if by or detector.models else scored_df.limit(0)


def train(
    table: DataFrame,
    key: Sequence[str] = (),
    features: Sequence[str] | None = None,
    *,
    by: Sequence[str] = (),
    null_policy: str = "drop",
    scale: bool = False,
    sample_size: int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> FittedDetector:
    """Fit detectors that store their imputation and scaling parameters, so a saved model can score raw rows.

    See ``detect_table`` for the arguments. With ``sample_size``, both preprocessing and models use only the sample.
    """
    features = list(features or get_numeric_features(table, exclude=by))
    df, key = _ensure_key(
        filter_finite_rows(table, features) if null_policy == "drop" else table,
        key,
        [*by, *features],
    )
    if sample_size is not None:
        df = _sample(df, key, [*by, *features], sample_size, settings)
    preprocessor = FeaturePreprocessor.learn(df, features, null_policy, scale)
    return replace(
        fit(preprocessor.apply(df), key, preprocessor.prepared, by, settings),
        preparation=preprocessor,
    )


def with_sample_flag(
    df: DataFrame, sample_df: DataFrame, key: Sequence[str], sample_size: int
) -> DataFrame:
    """Add an ``in_sample`` flag for the rows found in ``sample_df``, which has at most ``sample_size`` rows."""
    join_key = F.struct(*map(column, key))
    sample_key_col = result_name("drawn", df.columns)
    joined_df = df.join(
        with_join_hint(sample_df.select(join_key.alias(sample_key_col)), sample_size),
        join_key == F.col(sample_key_col),
        "left",
    )
    return joined_df.withColumn(
        result_name("in_sample", df.columns), F.isnotnull(sample_key_col)
    ).drop(sample_key_col)


def row_number_column(table: DataFrame) -> str:
    """Return the name of the row number column added to a table that has no key."""
    return result_name("row_no", table.columns)


def _ensure_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    return (
        (df, key)
        if key
        else (
            add_row_index(df, row_number_column(df), order_by),
            [row_number_column(df)],
        )
    )


def _sample(
    df: DataFrame,
    key: Sequence[str],
    extra_cols: Sequence[str],
    size: int,
    settings: Settings,
) -> DataFrame:
    projected_df = df.select(*map(column, dict.fromkeys([*key, *extra_cols])))
    return checkpoint(sample_rows(projected_df, key, size, settings.seed))
