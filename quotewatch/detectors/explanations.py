"""Explain local outlier factor (LOF) anomalies by the features in which a row differs from its neighbours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.densities import compute_classic_lof
from quotewatch.detectors.lof import CUTOFF_MARGIN
from quotewatch.detectors.neighbours.peers import exclude_self_neighbours
from quotewatch.detectors.neighbours.search import NeighbourSearch
from quotewatch.detectors.points import Points, feature_rows
from quotewatch.detectors.settings import CLASSIC_LOF, Settings
from quotewatch.operators.contamination import label_by_contamination
from quotewatch.operators.skew import join_lookup, with_join_hint


def explain_outliers(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    settings: Settings = CLASSIC_LOF,
) -> DataFrame:
    """Return one row per feature for each outlier flagged by classic LOF.

    Each row holds the outlier's ``score``, the feature's ``value``, the neighbours' mean (``peer_value``) and the
    feature's ``share`` of the squared distances to those neighbours. An outlier's shares sum to 1, unless it is
    identical to all its neighbours.
    """
    points = Points.of(feature_rows(df, key, features, settings), key)
    neighbours_df = NeighbourSearch.among(
        points, settings.neighbours + 1, settings.recall
    ).for_fitted(points)
    scored_df = compute_classic_lof(neighbours_df, points.n_rows).withColumnRenamed(
        "factor", "score"
    )
    outliers_df = label_by_contamination(scored_df, "score", settings.contamination)
    outliers_df = outliers_df.filter(
        F.col("score") > CUTOFF_MARGIN * F.col("cutoff")
    ).select("row_id", "score")

    feature_indices = range(len(features))
    features_df = points.frame.selectExpr(
        "row_id as peer", *[f"features[{i}] as x{i}" for i in feature_indices]
    )
    pairs_df = exclude_self_neighbours(neighbours_df).join(
        with_join_hint(outliers_df, points.n_rows), "row_id"
    )
    pairs_df = pairs_df.select("row_id", "score", F.explode("neighbours").alias("peer"))
    neighbour_stats_df = (
        join_lookup(pairs_df, features_df, ["peer"], points.n_rows)
        .groupBy("row_id", "score")
        .agg(
            F.array(*[F.avg(f"x{i}") for i in feature_indices]).alias("means"),
            F.array(*[F.var_pop(f"x{i}") for i in feature_indices]).alias("variances"),
        )
    )
    # The mean squared distance to the neighbours is the squared distance to their mean plus their variance.
    mean_sq_dists = [
        F.expr(f"pow(features[{i}] - means[{i}], 2) + variances[{i}]")
        for i in feature_indices
    ]
    contributions = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col("features")[i].alias("value"),
            F.col("means")[i].alias("peer_value"),
            F.try_divide(mean_sq_dists[i], "total").alias("share"),
        )
        for i, name in enumerate(features)
    ]
    joined_df = points.frame.join(
        neighbour_stats_df.hint("merge"), "row_id"
    ).withColumn("total", sum(mean_sq_dists))
    return joined_df.select(
        *[F.col("source")[name].alias(name) for name in key],
        "score",
        F.inline(F.array(*contributions)),
    )
