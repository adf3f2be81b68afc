"""Reports on the scored rows returned by ``detect``: counts, votes, rankings and plot data."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewatch.detectors.settings import PREFIXES
from quotewatch.functions.names import column, result_name
from quotewatch.operators.skew import measure_and_join_lookup
from quotewatch.session import checkpoint

SCATTER_BINS = 40

# A period has drifted if its flagged row count is more than this many standard deviations from the expected count.
DRIFT_DEVIATIONS = 3


def get_scored_methods(scored: DataFrame) -> list[str]:
    """Return the methods that have a label column in ``scored``."""
    return [
        method
        for method, prefix in PREFIXES.items()
        if f"{prefix}_anomaly" in scored.columns
    ]


def score_of(method: str) -> Column:
    """Return a method's score column."""
    return F.col(f"{PREFIXES[method]}_score")


def label_of(method: str) -> Column:
    """Return a method's 0/1 label column."""
    return F.col(f"{PREFIXES[method]}_anomaly")


def select_scores_and_labels(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and each method's score and label."""
    result_cols = [
        get_col(method)
        for method in get_scored_methods(scored)
        for get_col in (score_of, label_of)
    ]
    return scored.select(*map(column, columns), *result_cols)


def unpivot_by_method(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per scored row and method: ``method``, the ``columns``, ``score`` and ``anomaly``.

    An output column whose name collides with one of ``columns`` is renamed to ``detector_<name>``.
    """
    method, score, anomaly = (
        result_name(name, columns) for name in ("method", "score", "anomaly")
    )
    result_structs = [
        F.struct(
            F.lit(name).alias(method),
            score_of(name).alias(score),
            label_of(name).alias(anomaly),
        )
        for name in get_scored_methods(scored)
    ]
    id_cols = list(map(column, columns))
    return scored.select(*id_cols, F.inline(F.array(*result_structs))).select(
        method, *id_cols, score, anomaly
    )


def flagged_rows(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each anomalous row once for every method that flags it, with that method's score."""
    anomaly = result_name("anomaly", columns)
    return unpivot_by_method(scored, columns).filter(F.col(anomaly) == 1).drop(anomaly)


def detection_counts(
    table: DataFrame, scored: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count the total, scored, excluded and anomalous rows of ``table`` per group and method."""
    methods = get_scored_methods(scored)
    labels = scored.select(*by, *map(label_of, methods))
    anomaly_counts = [F.count_if(label_of(method) == 1) for method in methods]
    counts = (
        table.select(*by, F.lit(True).alias("offered"))
        .unionByName(labels, allowMissingColumns=True)
        .groupBy(*by)
        .agg(
            F.count("offered").alias("n_rows"),
            F.count(label_of(methods[0])).alias("n_scored"),
            F.map_from_arrays(F.lit(methods), F.array(*anomaly_counts)).alias(
                "flagged"
            ),
        )
    )
    n_excluded = (F.col("n_rows") - F.col("n_scored")).alias("n_left_out")
    counts = counts.select("*", F.explode("flagged").alias("method", "n_anomalies"))
    return counts.select(*by, "method", "n_rows", "n_scored", n_excluded, "n_anomalies")


def with_votes(scored: DataFrame) -> DataFrame:
    """Add the number of methods that flag each row (``votes``) and the majority vote (``consensus``)."""
    methods = get_scored_methods(scored)
    votes = sum(map(label_of, methods))
    return scored.withColumns({"votes": votes, "consensus": 2 * votes > len(methods)})


def method_agreement(scored: DataFrame) -> DataFrame:
    """Cross-tabulate labels for each pair of methods; ``overlap`` is the Jaccard index of their flagged rows."""
    cases = {
        "n_both": (1, 1),
        "n_only_a": (1, 0),
        "n_only_b": (0, 1),
        "n_neither": (0, 0),
    }
    pairs = [
        F.struct(
            F.lit(left).alias("method_a"),
            F.lit(right).alias("method_b"),
            F.count("*").alias("n_scored"),
            *[
                F.count_if((label_of(left) == a) & (label_of(right) == b)).alias(name)
                for name, (a, b) in cases.items()
            ],
        )
        for left, right in combinations(get_scored_methods(scored), 2)
    ]
    crosstab = scored.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))
    return crosstab.withColumn(
        "overlap", F.try_divide("n_both", F.col("n_scored") - F.col("n_neither"))
    )


def compute_precision_recall(scored: DataFrame, known_faults: DataFrame) -> DataFrame:
    """Compute each method's ``precision`` and ``recall``, using known faulty rows as ground truth.

    ``known_faults`` contains only the join key columns. Faulty rows that were not scored are ignored.
    """
    join_key = known_faults.columns
    faults = known_faults.distinct().withColumn("is_faulty", F.lit(True))
    labels = unpivot_by_method(
        measure_and_join_lookup(scored, faults, join_key, "left"), ["is_faulty"]
    )
    counts = labels.groupBy("method").agg(
        F.count("*").alias("n_scored"),
        F.sum("anomaly").alias("n_flagged"),
        F.count("is_faulty").alias("n_faulty"),
        F.count_if(F.col("is_faulty") & (F.col("anomaly") == 1)).alias("n_found"),
    )
    return counts.withColumns(
        {
            "precision": F.try_divide("n_found", "n_flagged"),
            "recall": F.try_divide("n_found", "n_faulty"),
        }
    )


def strangest_rows(
    scored: DataFrame, key: Sequence[str], columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Return each method's top ``n_rows`` rows by score, with their ``rank``.

    Scores are compared at nine significant digits so that ties are broken by key, not by floating-point error.
    """
    scored = checkpoint(select_scores_and_labels(scored, [*key, *columns]))
    sort_cols = [F.desc("rounded_score"), *key]
    top_dfs = [
        scored.select(
            F.lit(method).alias("method"),
            *key,
            *columns,
            score_of(method).alias("score"),
        )
        .withColumn(
            "rounded_score", F.format_string("%.8e", "score").try_cast("double")
        )
        .orderBy(*sort_cols)
        .limit(n_rows)
        for method in get_scored_methods(scored)
    ]
    rank = (
        F.row_number()
        .over(Window.partitionBy("method").orderBy(*sort_cols))
        .alias("rank")
    )
    return reduce(DataFrame.union, top_dfs).select(
        "method", rank, *key, *columns, "score"
    )


def join_scores_to_source(
    source: DataFrame, scored: DataFrame, key: Sequence[str], method: str
) -> DataFrame:
    """Left-join a method's ``score`` and ``anomaly`` to ``source`` on ``key``; unscored keys get nulls."""
    results = scored.select(
        *key, score_of(method).alias("score"), label_of(method).alias("anomaly")
    )
    return measure_and_join_lookup(source, results, key, "left")


def find_anomaly_episodes(
    scored: DataFrame, series_cols: Sequence[str], month: Column, method: str
) -> DataFrame:
    """Group each series' consecutive flagged months into episodes (gaps and islands), so each event raises one alert.

    ``scored`` has one row per series and ``month`` (a date), so window partitions are bounded by the month count.
    """
    flagged = scored.filter((label_of(method) == 1) & month.isNotNull())
    flagged = flagged.select(
        *series_cols, month.alias("month"), score_of(method).alias("score")
    )
    row_number = F.row_number().over(Window.partitionBy(*series_cols).orderBy("month"))
    return (
        flagged.withColumn("episode", F.add_months("month", -row_number))
        .groupBy(*series_cols, "episode")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").alias("n_months"),
            F.max("score").alias("peak_score"),
        )
        .drop("episode")
    )


def measure_drift(
    scored: DataFrame, period: Sequence[str], contamination: float
) -> DataFrame:
    """Compare the anomaly rate on new rows with the ``contamination`` used for fitting, per method and period.

    ``deviations`` is the binomial z-score of the difference. A model that has ``drifted``
    no longer matches the data it scores and should be refitted.
    """
    labels = unpivot_by_method(scored, period).filter("anomaly is not null")
    counts = labels.groupBy("method", *period).agg(
        F.count("*").alias("n_scored"), F.sum("anomaly").alias("n_flagged")
    )
    anomaly_rate = F.col("n_flagged") / F.col("n_scored")
    z_score = (anomaly_rate - contamination) / F.sqrt(
        contamination * (1 - contamination) / F.col("n_scored")
    )
    return counts.withColumns(
        {
            "flagged_share": anomaly_rate,
            "deviations": z_score,
            "drifted": F.abs(z_score) > DRIFT_DEVIATIONS,
        }
    )


def scatter_bins(
    scored: DataFrame, features: Sequence[str], n_bins: int = SCATTER_BINS
) -> DataFrame:
    """Build an equal-width 2D histogram of all rows and each method's anomalies over the first two ``features``.

    The result is small enough to plot regardless of table size. It is empty if there are fewer than two features.
    """
    if len(features) < 2:
        return scatter_bins(
            scored.limit(0).withColumn("no_axis", F.lit(0.0)),
            ["no_axis", "no_axis"],
            n_bins,
        )
    methods = get_scored_methods(scored)
    axes = [
        column(name).cast("double").alias(axis) for axis, name in zip("xy", features)
    ]
    plot_df = checkpoint(scored.select(*axes, *map(label_of, methods)))
    ranges = plot_df.agg(
        *[F.array(F.min(axis), F.max(axis)).alias(axis) for axis in "xy"]
    ).first()
    bins, edges = [], []
    for axis in "xy":
        low, high = (bound or 0.0 for bound in ranges[axis])
        bin_idx = (
            F.floor(n_bins * (F.col(axis) - low) / (high - low))
            if high > low
            else F.lit(0)
        )
        bins.append(
            F.least(bin_idx, F.lit(n_bins - 1)).cast("int").alias(f"{axis}_bin")
        )
        edges.append(
            (low + F.col(f"{axis}_bin") * (high - low) / n_bins).alias(f"{axis}_low")
        )
    anomaly_counts = {
        f"n_{PREFIXES[method]}": F.sum(label_of(method)) for method in methods
    }
    counts = {"n_rows": F.count("*"), **anomaly_counts}
    grouped = plot_df.select("*", *bins).groupBy("x_bin", "y_bin")
    histogram = grouped.agg(*[count.alias(name) for name, count in counts.items()])
    return histogram.select("x_bin", "y_bin", *edges, *counts)
