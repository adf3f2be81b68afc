"""Selection, profiling, imputation and scaling of numeric features for the detectors."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quotewatch.functions.evaluation import filter_without_pushdown
from quotewatch.functions.names import column, quoted
from quotewatch.functions.parsing import finite_or_null

NULL_POLICIES = ("drop", "mean", "zero")

# A feature whose standard deviation is below this is treated as constant and scaled to 0.
MIN_STDDEV = 1e-9

# If the variance of all feature values is below this, the kernel gamma defaults to 1.
MIN_VARIANCE = 1e-12


class NoFeaturesError(ValueError):
    """Raised when a DataFrame has no numeric feature columns."""


def get_numeric_features(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, excluding identifiers (``id``, ``*_id``)."""
    features = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType)
        and field.name not in exclude
        and field.name.lower().rsplit("_", 1)[-1] != "id"
    ]
    if not features:
        raise NoFeaturesError(f"None of the columns {df.columns} is a numeric feature.")
    return features


def missing_count(features: Sequence[str]) -> Column:
    """Count a row's features that are null, NaN or infinite."""
    return F.expr(
        " + ".join(
            f"if(abs(double({quoted(name)})) < double('Infinity'), 0, 1)"
            for name in features
        )
    )


def filter_finite_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep the rows whose features are all finite."""
    return filter_without_pushdown(df, missing_count(features) == 0)


def profile_features(df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Profile each feature in one pass: row count, and count, range, mean and population stddev of finite values."""
    summaries = []
    for position, name in enumerate(features or get_numeric_features(df), start=1):
        value = finite_or_null(column(name).cast("double"))
        summaries.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.lit(position).alias("position"),
                F.count("*").alias("n_rows"),
                F.count(value).alias("n_finite"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                F.avg(value).alias("mean_value"),
                F.stddev_pop(value).alias("std_value"),
            )
        )
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Fitted imputation and scaling parameters, so that new data is preprocessed like the training data.

    Attributes:
        features: The columns to preprocess.
        fillers: The fill value for each feature's null or non-finite values. If empty, such rows are dropped.
        scaling: The mean and stddev used for each feature's z-score ``z_<feature>``. If empty, scaling is skipped.
    """

    features: list[str]
    fillers: dict[str, float]
    scaling: dict[str, Sequence[float | None]]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        features: Sequence[str],
        null_policy: str = "drop",
        scale: bool = False,
    ) -> Self:
        """Fit a preprocessor on ``df``. The imputed mean defaults to 0 for a feature with no finite values."""
        if null_policy not in NULL_POLICIES:
            raise ValueError(
                f"Unknown null policy {null_policy!r}; choose from {', '.join(NULL_POLICIES)}."
            )
        fill_values = dict.fromkeys(features, 0.0) if null_policy == "zero" else {}
        if null_policy == "mean":
            fill_values = {
                row.feature: row.mean_value or 0.0
                for row in profile_features(df, features).collect()
            }
        profile = (
            profile_features(
                cls(list(features), fill_values, {}).apply(df), features
            ).collect()
            if scale
            else []
        )
        return cls(
            list(features),
            fill_values,
            {row.feature: (row.mean_value, row.std_value) for row in profile},
        )

    @property
    def prepared(self) -> list[str]:
        """The names of the preprocessed feature columns."""
        return (
            [f"z_{name}" for name in self.features] if self.scaling else self.features
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Preprocess ``df``. Imputed features become doubles, and ``n_filled`` counts imputed values per row."""
        if self.fillers:
            imputed = {
                name: F.coalesce(finite_or_null(column(name)), F.lit(fill))
                for name, fill in self.fillers.items()
            }
            df = df.withColumns({**imputed, "n_filled": missing_count(self.features)})
        else:
            df = filter_finite_rows(df, self.features)
        return df.withColumns(
            {
                f"z_{name}": _z_score(name, *stats)
                for name, stats in self.scaling.items()
            }
        )


def apply_null_policy(df: DataFrame, features: Sequence[str], policy: str) -> DataFrame:
    """Drop rows with a missing feature, or impute the mean or zero; ``n_filled`` counts imputed values per row.

    Features are returned as doubles.
    """
    if policy == "drop":
        df = filter_finite_rows(df, features)
        policy = "zero"
    return FeaturePreprocessor.learn(df, features, policy).apply(df)


def summarise_null_policies(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Report for each null policy how many rows it drops and how many values it fills."""
    missing_counts_df = df.select(missing_count(features).alias("missing")).agg(
        F.count_if(F.col("missing") > 0).alias("rows"),
        F.coalesce(F.sum("missing"), F.lit(0)).alias("values"),
    )
    is_drop_policy = F.col("policy") == "drop"
    return missing_counts_df.withColumn(
        "policy", F.explode(F.lit(list(NULL_POLICIES)))
    ).select(
        "policy",
        F.when(is_drop_policy, F.col("rows")).otherwise(0).alias("rows_dropped"),
        F.when(is_drop_policy, 0).otherwise(F.col("values")).alias("values_filled"),
    )


def standardise(df: DataFrame, profile_df: DataFrame, prefix: str = "") -> DataFrame:
    """Convert features to z-scores named ``<prefix><feature>``.

    ``profile_df`` has one row per feature with its ``mean_value`` and ``std_value``, as returned by
    ``profile_features``. Passing it in allows new data to be scaled with statistics from earlier data.
    """
    stats = sorted(
        profile_df.select("position", "feature", "mean_value", "std_value").collect()
    )
    return df.withColumns(
        {prefix + name: _z_score(name, mean, stddev) for _, name, mean, stddev in stats}
    )


def _z_score(name: str, mean: float | None, stddev: float | None) -> Column:
    has_valid_stddev = stddev is not None and MIN_STDDEV <= stddev < float("inf")
    return (column(name) - mean) / stddev if has_valid_stddev else F.lit(0.0)


def compute_kernel_gammas(
    df: DataFrame, vector: Column, by: str, overall: bool = False
) -> DataFrame:
    """Return the Gaussian kernel's ``gamma`` per group: 1 / (feature count * variance of all feature values).

    If ``overall`` is set, add a rollup row across all groups, with a null ``by``.
    """
    exploded_df = df.select(by, F.posexplode(vector).alias("place", "entry"))
    stats_df = (exploded_df.rollup(by) if overall else exploded_df.groupBy(by)).agg(
        F.count_if(F.col("place") == 0).alias("n_rows"),
        (F.max("place") + 1).alias("width"),
        F.var_pop("entry").alias("entry_variance"),
    )
    variance = F.col("entry_variance")
    gamma = F.when(variance < MIN_VARIANCE, 1.0).otherwise(
        1 / (F.col("width") * variance)
    )
    return stats_df.select(by, "n_rows", "entry_variance", gamma.alias("gamma"))
