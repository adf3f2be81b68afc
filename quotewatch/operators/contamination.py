"""Converts anomaly scores to labels using a contamination rate (the expected fraction of anomalous rows)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.operators.quantiles import SKETCH_ACCURACY, exact_quantile
from quotewatch.operators.skew import join_lookup, add_summary_literals
from quotewatch.session import checkpoint, checkpoint_measured

# Default fraction of rows to flag as anomalies.
DEFAULT_CONTAMINATION = 0.05


def label_by_contamination(
    df: DataFrame, score_column: str, contamination: float = DEFAULT_CONTAMINATION
) -> DataFrame:
    """Add ``cutoff``, the exact ``1 - contamination`` quantile of the scores, and a 0/1 ``anomaly`` label.

    Only scores strictly above the cutoff are flagged, so tied scores get the same label.
    """
    df, stats = checkpoint_measured(df)
    quantile = exact_quantile(
        df, score_column, 1 - contamination, largest=stats["rows"]
    )
    with_cutoff = add_summary_literals(
        df, quantile.select(F.col(score_column).alias("cutoff"))
    )
    return with_cutoff.withColumn(
        "anomaly", (F.col(score_column) > F.col("cutoff")).cast("int")
    )


def approximate_cutoffs(
    df: DataFrame,
    score_column: str,
    by: str,
    contamination: float = DEFAULT_CONTAMINATION,
) -> DataFrame:
    """Estimate the contamination cutoff per group, plus a global cutoff in a row where ``by`` is null.

    Each ``cutoff`` is an observed score with a relative rank error of at most 1/SKETCH_ACCURACY. ``n_scores``
    and ``n_flagged`` (the number of scores above the cutoff) are exact.
    """
    df = checkpoint(df.select(by, score_column))
    approx_cutoff = F.percentile_approx(
        score_column, 1 - contamination, SKETCH_ACCURACY
    ).alias("cutoff")
    cutoffs = (
        df.groupBy(by)
        .agg(approx_cutoff)
        .unionByName(df.agg(approx_cutoff), allowMissingColumns=True)
    )
    cutoffs, stats = checkpoint_measured(
        cutoffs, overall=F.max(F.when(F.isnull(by), F.col("cutoff")))
    )
    global_cutoff = F.lit(stats["overall"]).cast("double")
    counts = (
        join_lookup(df, cutoffs, [by], stats["rows"])
        .rollup(by)
        .agg(
            F.count("*").alias("n_scores"),
            F.max("cutoff").alias("own_cutoff"),
            F.count_if(F.col(score_column) > F.col("cutoff")).alias("above_own"),
            F.count_if(F.col(score_column) > global_cutoff).alias("above_overall"),
        )
    )
    return counts.select(
        by,
        "n_scores",
        F.when(F.isnull(by), global_cutoff)
        .otherwise(F.col("own_cutoff"))
        .alias("cutoff"),
        F.when(F.isnull(by), F.col("above_overall"))
        .otherwise(F.col("above_own"))
        .alias("n_flagged"),
    )
