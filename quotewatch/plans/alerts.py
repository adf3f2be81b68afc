"""Persist detection results: labelled exports, the current alerts table and an alert change log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.reports import (
    unpivot_by_method,
    flagged_rows,
    label_of,
    get_scored_methods,
    score_of,
)
from quotewatch.sources.warehouse import Warehouse


def export_labelled_rows(
    warehouse: Warehouse, table: str, scored_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Write scored rows partitioned by anomaly label and method, and return the anomalous rows.

    Atomically overwrites the partitions for both labels, but only for the methods present in ``scored_df``.
    """
    partitions = [
        f"anomaly={label}/method={method}"
        for label in (0, 1)
        for method in get_scored_methods(scored_df)
    ]
    warehouse.replace_partitions(
        table,
        unpivot_by_method(scored_df, columns),
        ["anomaly", "method"],
        emptied=partitions,
    )
    return warehouse.read(table).filter("anomaly = 1").drop("anomaly")


def upsert_alerts(
    warehouse: Warehouse,
    table: str,
    scored_df: DataFrame,
    key: Sequence[str],
    method: str,
    run_id: str,
) -> DataFrame:
    """Upsert one detection run into the alerts table and return the table. Idempotent for each ``run_id``.

    Each alert has a ``status`` of ``new``, ``kept`` or ``cleared`` relative to the previous run, and both runs' scores.
    Previously cleared alerts are retained. All scores are stored per run in ``<table>_scores``.
    """
    scores_table = f"{table}_scores"
    previous_runs = warehouse.deliveries(table)
    if run_id in previous_runs:
        return warehouse.read(table)
    scores_df = scored_df.select(
        F.struct(*key), score_of(method), label_of(method)
    ).toDF("key", "score", "anomaly")
    warehouse.append(scores_table, scores_df, run_id)

    new_df = warehouse.read_delivery(scores_table, run_id)
    old_df = (
        warehouse.read_delivery(scores_table, previous_runs[-1])
        if previous_runs
        else new_df.limit(0)
    )
    joined_df = old_df.toDF("key", "old_score", "was").join(
        new_df.toDF("key", "new_score", "is_now"), "key", "full"
    )
    was_anomaly = F.col("was") == 1
    is_anomaly = F.col("is_now") == 1
    status = (
        F.when(was_anomaly & is_anomaly, "kept")
        .when(is_anomaly, "new")
        .otherwise("cleared")
        .alias("status")
    )
    alerts_df = joined_df.filter(was_anomaly | is_anomaly).select(
        "key", status, "old_score", "new_score"
    )
    if previous_runs:
        existing_df = warehouse.read(table).select(
            F.struct(*key).alias("key"), "status", "old_score", "new_score"
        )
        alerts_df = alerts_df.union(
            existing_df.filter("status = 'cleared'").join(
                new_df.filter("anomaly = 1"), "key", "left_anti"
            )
        )
    return warehouse.overwrite(
        table,
        alerts_df.select("key.*", "status", "old_score", "new_score"),
        delivery=run_id,
    )


def log_alert_changes(
    warehouse: Warehouse,
    table: str,
    scored_df: DataFrame,
    key: Sequence[str],
    delivery_id: str,
) -> None:
    """Append an event for each alert that this run has ``raised`` (with its score) or ``withdrawn``.

    A snapshot of the open alerts is stored per delivery in ``<table>_open`` to avoid reading the change log.
    """
    open_alerts_table = f"{table}_open"
    previous_deliveries = warehouse.deliveries(table)
    flagged_df = flagged_rows(scored_df, key).select(
        F.struct("method", *key).alias("alert"), "score"
    )
    warehouse.append(open_alerts_table, flagged_df, delivery_id)
    changes_df = warehouse.read_delivery(open_alerts_table, delivery_id)
    if previous_deliveries:
        previous_df = warehouse.read_delivery(
            open_alerts_table, previous_deliveries[-1]
        ).toDF("alert", "old_score")
        changes_df = changes_df.join(previous_df, "alert", "full").filter(
            "old_score is null or score is null"
        )
    event = F.when(F.isnull("score"), "withdrawn").otherwise("raised").alias("event")
    warehouse.append(table, changes_df.select("alert.*", event, "score"), delivery_id)
