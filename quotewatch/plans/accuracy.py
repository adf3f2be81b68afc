"""Job that evaluates the detectors against reported incidents to select a method and contamination rate."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewatch.detectors.detect import score_by_contamination
from quotewatch.detectors.reports import unpivot_by_method
from quotewatch.detectors.settings import METHODS
from quotewatch.operators.features import get_numeric_features
from quotewatch.operators.prices import year_and_month
from quotewatch.operators.skew import measure_and_join_lookup
from quotewatch.plans.detections import DETECTIONS
from quotewatch.plans.loads import LoadConfig, all_loads
from quotewatch.plans.runs import job_run
from quotewatch.session import checkpoint, run_concurrently
from quotewatch.sources.feeds import INCIDENT_REPORTS
from quotewatch.sources.warehouse import Warehouse

CHOICES_TABLE = "ml.detector_choices"

CONTAMINATION_PERCENTS = (1, 5, 10)
CONFIRMED_FINDINGS = ("fault", "shock")

# A row is held out if its lowest source record id is a multiple of this.
HOLDOUT_EVERY = 5


def holdout_table(feed_name: str) -> str:
    """Return the name of the table that stores a feed's labelled holdout rows per method and contamination rate."""
    return f"ml.{feed_name}_holdout_labels"


def measure_accuracy(
    warehouse: Warehouse,
    data_dir: str,
    percents: Sequence[int] = CONTAMINATION_PERCENTS,
) -> DataFrame:
    """Return precision, recall and F1 on the holdout set for every feed, method and contamination rate.

    A row is a ``known`` anomaly if a report confirms a fault or shock in one of its records. Models are never trained
    on the reports or holdout rows. Each feed's best result by F1 is flagged ``chosen`` and saved to ``CHOICES_TABLE``.
    """
    with job_run(warehouse, "holdout_accuracy"):
        steps = [
            partial(_count_holdout_outcomes, warehouse, data_dir, load, percents)
            for load in all_loads().values()
        ]
        counts_df = reduce(DataFrame.union, run_concurrently(warehouse.spark, steps))
        true_positives = F.col("n_hits")
        n_flagged = F.col("n_flagged")
        n_known = F.col("n_known")
        ratios = {
            "precision": (true_positives, n_flagged),
            "recall": (true_positives, n_known),
            "f1": (2 * true_positives, n_flagged + n_known),
        }
        metrics_df = counts_df.withColumns(
            {name: F.try_divide(*operands) for name, operands in ratios.items()}
        )
        window = Window.partitionBy("feed").orderBy(
            F.desc_nulls_last("f1"), "contamination_pct", "method"
        )
        metrics_df = checkpoint(
            metrics_df.withColumn("chosen", F.row_number().over(window) == 1)
        )
        warehouse.overwrite(CHOICES_TABLE, metrics_df.filter("chosen").drop("chosen"))
        return metrics_df


def _count_holdout_outcomes(
    warehouse: Warehouse, data_dir: str, load: LoadConfig, percents: Sequence[int]
) -> DataFrame:
    """Label and save one feed's holdout rows, then count the outcomes for every method and contamination rate."""
    detection = DETECTIONS[load.feed.name]
    df = _load_rows_with_ground_truth(warehouse, data_dir, load)
    percent_by_rate = {percent / 100: percent for percent in percents}
    group_cols = ["method", "contamination_pct"]
    splits = (df.filter("not held_out"), df.filter("held_out"))
    features = get_numeric_features(df)
    results = score_by_contamination(
        *splits,
        detection.key,
        features,
        detection.by,
        detection.settings,
        list(percent_by_rate),
    )
    label_dfs = [
        unpivot_by_method(scored_df, [*detection.key, "known"]).withColumn(
            "contamination_pct", F.lit(percent_by_rate[rate])
        )
        for rate, scored_df in results
    ]
    holdout_df = warehouse.overwrite(
        holdout_table(load.feed.name),
        reduce(DataFrame.union, label_dfs).dropna(subset="anomaly"),
    )
    param_grid_df = warehouse.spark.range(1).select(
        F.explode(F.lit(list(METHODS))), F.explode(F.lit(list(percents)))
    )
    is_known = F.col("known")
    is_flagged = F.col("anomaly") == 1
    counts_df = (
        holdout_df.unionByName(
            param_grid_df.toDF(*group_cols), allowMissingColumns=True
        )
        .groupBy(group_cols)
        .agg(
            F.count("anomaly").alias("n_scored"),
            F.count_if(is_known).alias("n_known"),
            F.count_if(is_flagged).alias("n_flagged"),
            F.count_if(is_known & is_flagged).alias("n_hits"),
        )
    )
    return counts_df.select(F.lit(load.feed.name).alias("feed"), "*")


def _load_rows_with_ground_truth(
    warehouse: Warehouse, data_dir: str, load: LoadConfig
) -> DataFrame:
    """Return the feed's detection candidates with a ``held_out`` flag and the ground truth label ``known``."""
    detection = DETECTIONS[load.feed.name]
    cleaned_df = load.clean(load.feed.read(warehouse.spark, data_dir))
    reports_df = INCIDENT_REPORTS.read(warehouse.spark, data_dir).filter(
        F.col("finding").isin(*CONFIRMED_FINDINGS)
    )
    reported_ids_df = (
        reports_df.selectExpr(
            f"{load.feed.name}_record_id as record_id", "true as reported"
        )
        .dropna()
        .distinct()
    )
    row_key = F.struct(*detection.key).alias("row")
    records_df = (
        cleaned_df.select("*", *year_and_month())
        if "year" in detection.key
        else cleaned_df
    ).select(row_key, "record_id")
    ground_truth_df = (
        measure_and_join_lookup(records_df, reported_ids_df, ["record_id"], "left")
        .groupBy("row")
        .agg(
            (F.min("record_id") % HOLDOUT_EVERY == 0).alias("held_out"),
            (F.count("reported") > 0).alias("known"),
        )
    )
    return checkpoint(
        detection.candidates(load.derive(cleaned_df))
        .select("*", row_key)
        .join(ground_truth_df, "row")
        .drop("row")
    )
