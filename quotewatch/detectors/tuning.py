"""Parameter sensitivity analysis for the local outlier factor (LOF)."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.densities import compute_classic_lof
from quotewatch.detectors.lof import CUTOFF_MARGIN
from quotewatch.detectors.neighbours.search import NeighbourSearch
from quotewatch.detectors.points import Points, feature_rows
from quotewatch.detectors.settings import DEFAULT_SETTINGS
from quotewatch.operators.quantiles import order_statistic
from quotewatch.operators.skew import join_lookup, with_join_hint
from quotewatch.session import checkpoint, run_concurrently

PARAMETER_COLUMNS = ("n_neighbours", "contamination_pct")


def sweep_parameters(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    k_values: Sequence[int] = (10, 20, 40),
    contamination_pcts: Sequence[int] = (1, 5, 10),
    baseline: tuple[int, int] = (20, 5),
) -> DataFrame:
    """Count the rows flagged by classic LOF for each combination of neighbour count and contamination percentage.

    ``n_shared`` counts those also flagged under ``baseline``. The neighbour search runs once, for the largest k.
    """
    if baseline[0] not in k_values or baseline[1] not in contamination_pcts:
        raise ValueError(
            f"The baseline {baseline} must be one of the combinations tried."
        )
    points = Points.of(feature_rows(df, key, features, DEFAULT_SETTINGS), key)
    neighbours_df = NeighbourSearch.among(points, max(k_values) + 1).for_fitted(points)
    lof_dfs = run_concurrently(
        df.sparkSession,
        [
            partial(_compute_lof_for_k, neighbours_df, k, points.n_rows)
            for k in k_values
        ],
    )
    trials_df = reduce(DataFrame.union, lof_dfs).withColumn(
        "contamination_pct", F.explode(F.lit(list(contamination_pcts)))
    )

    cutoffs_df = order_statistic(
        trials_df, "factor", _cutoff_position, PARAMETER_COLUMNS, points.n_rows
    )
    cutoffs_df = checkpoint(
        cutoffs_df.select(*PARAMETER_COLUMNS, F.col("factor").alias("cutoff"))
    )
    scored_df = join_lookup(
        trials_df,
        cutoffs_df,
        PARAMETER_COLUMNS,
        len(k_values) * len(contamination_pcts),
    )
    scored_df = scored_df.withColumn(
        "flagged", F.col("factor") > CUTOFF_MARGIN * F.col("cutoff")
    )
    is_baseline = (F.col("n_neighbours") == baseline[0]) & (
        F.col("contamination_pct") == baseline[1]
    )
    baseline_df = scored_df.filter(is_baseline & F.col("flagged")).select(
        "row_id", F.col("flagged").alias("usually")
    )
    return (
        scored_df.join(with_join_hint(baseline_df, points.n_rows), "row_id", "left")
        .groupBy(*PARAMETER_COLUMNS, "cutoff")
        .agg(
            F.count_if("flagged").alias("n_flagged"),
            F.expr("count_if(flagged and usually) as n_shared"),
        )
    )


def _compute_lof_for_k(lists: DataFrame, k: int, n_rows: int) -> DataFrame:
    truncated_df = lists.withColumns(
        {name: F.slice(name, 1, k + 1) for name in ("neighbours", "distances")}
    )
    return checkpoint(compute_classic_lof(truncated_df, n_rows)).withColumn(
        "n_neighbours", F.lit(k)
    )


def _cutoff_position(n_rows: Column) -> Column:
    return (100 - F.col("contamination_pct")) * (n_rows - 1) / 100
