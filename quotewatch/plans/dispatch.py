"""Run detectors on tables by name, for a single request or a batch of requests."""

import re
from collections.abc import Container
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.points import MIN_ROWS
from quotewatch.detectors.reports import flagged_rows
from quotewatch.detectors.settings import METHODS, PREFIXES, Settings
from quotewatch.detectors.tables import detect_table, row_number_column
from quotewatch.functions.parsing import ascii_lower
from quotewatch.operators.features import (
    NoFeaturesError,
    get_numeric_features,
    filter_finite_rows,
)
from quotewatch.plans.detections import DETECTIONS, report_counts
from quotewatch.plans.runs import job_run
from quotewatch.session import checkpoint, no_rows, run_concurrently
from quotewatch.sources import catalog
from quotewatch.sources.warehouse import Warehouse

OUTCOME_SCHEMA = "table_name string, wanted string, method string, n_scored bigint, n_anomalies bigint"

RESULT_COLUMN_PATTERN = re.compile(
    rf"({'|'.join(PREFIXES.values())})_(score|cutoff|anomaly|radius|gamma|weight)", re.I
)


def read_detection_input(
    warehouse: Warehouse, name: str
) -> tuple[DataFrame, tuple[str, ...]]:
    """Read a table from the warehouse, falling back to the session catalog, and return it with its key if known.

    Result columns from a previous detection are renamed to ``input_<name>``.
    """
    in_warehouse = name.lower() in warehouse.tables()
    df = (
        warehouse.read(name)
        if in_warehouse
        else catalog.read_catalog_table(warehouse.spark, name)
    )
    for detection in DETECTIONS.values():
        if in_warehouse and detection.input_table == name.lower():
            return detection.candidates(df), detection.key
    return (
        df.withColumnsRenamed(
            {
                col: f"input_{col}"
                for col in filter(RESULT_COLUMN_PATTERN.fullmatch, df.columns)
            }
        ),
        (),
    )


def find_anomalies(
    warehouse: Warehouse,
    name: str,
    method: str | Settings = "isolation_forest",
    **options: Any,
) -> DataFrame:
    """Score a table by name, log the anomaly counts, and return the flagged rows with their keys and scores.

    Args:
        warehouse: The warehouse to search before falling back to the session catalog.
        name: The table name.
        method: ``isolation_forest``, ``lof`` or ``ocsvm`` (case-insensitive), or a ``Settings`` instance.
        options: Additional arguments for ``detect_table``, such as ``key``, ``scale`` or ``sample_size``.

    Raises:
        MissingTableError: The table does not exist.
        NoFeaturesError: The table has no numeric columns.
        UnknownMethodError: The method is not supported.
    """
    input_df, default_key = read_detection_input(warehouse, name)
    key = options.pop("key", None) or default_key
    features = options.pop("features", None) or get_numeric_features(
        input_df, exclude=options.get("by", ())
    )
    settings = Settings(methods=(method,)) if isinstance(method, str) else method
    scored_df = checkpoint(
        detect_table(input_df, key, features, settings=settings, **options)
    )
    report_counts(name, input_df, scored_df)
    return flagged_rows(
        scored_df,
        input_df.columns if key else [row_number_column(input_df), *input_df.columns],
    )


def flagged_table(target_table: str) -> str:
    """Return the name of the table that stores flagged rows for ``target_table``, partitioned by method."""
    return f"ml.flagged_{target_table.lower().replace('.', '__')}"


def read_requested_anomalies(
    warehouse: Warehouse, target_table: str, method: str
) -> DataFrame:
    """Return the rows flagged by the latest accepted request for this table and method, including their keys."""
    flagged_df = warehouse.read(flagged_table(target_table))
    return flagged_df.filter(flagged_df[0] == method.lower())


def dispatch_requests(
    warehouse: Warehouse, requests: DataFrame, allowed: Container[str] | None = None
) -> DataFrame:
    """Run each distinct valid request once, write its flagged rows, and return a result row for every request.

    The ``status`` is the first match among ``missing_table``, ``no_features``, ``unknown_method`` and
    ``ok``. Names are ASCII case-insensitive but are not trimmed. Tables are resolved in the warehouse first,
    then in the catalog. If ``allowed`` is given, tables outside that allowlist are reported as missing.
    """

    def is_available(name: str) -> bool:
        return (allowed is None or name in allowed) and (
            name in warehouse_tables or catalog.table_exists(warehouse.spark, name)
        )

    detector = ascii_lower(F.col("detector"))
    normalized_df = requests.select(
        "request_id",
        ascii_lower(F.col("target_table")).alias("table_name"),
        F.when(detector.isin(*METHODS), detector).alias("wanted"),
    )
    with job_run(warehouse, "request_dispatch"):
        warehouse_tables = warehouse.tables()
        grouped_df = (
            normalized_df.dropna(subset="table_name")
            .groupBy("table_name")
            .agg(F.collect_set("wanted"))
        )
        methods_by_table = {
            name: methods
            for name, methods in grouped_df.toLocalIterator()
            if is_available(name)
        }
        counts = run_concurrently(
            warehouse.spark,
            [
                partial(_run_detectors_on_table, warehouse, *item)
                for item in methods_by_table.items()
            ],
        )
    scored_counts = {
        name: count
        for name, count in zip(methods_by_table, counts)
        if count >= MIN_ROWS
    }

    status = (
        F.when(
            ~F.col("table_name").isin(list(methods_by_table)).eqNullSafe(True),
            "missing_table",
        )
        .when(~F.col("table_name").isin(list(scored_counts)), "no_features")
        .when(F.isnull("wanted"), "unknown_method")
        .otherwise("ok")
    )
    outcome_dfs = [
        read_requested_anomalies(warehouse, name, method).select(
            *map(F.lit, (name, method, method, count)), F.count("*")
        )
        for name, count in scored_counts.items()
        for method in methods_by_table[name]
    ]
    outcomes_df = reduce(
        DataFrame.union, outcome_dfs, no_rows(warehouse.spark, OUTCOME_SCHEMA)
    )
    results_df = normalized_df.join(
        F.broadcast(outcomes_df), ["table_name", "wanted"], "left"
    )
    return results_df.select(
        "request_id", status.alias("status"), "method", "n_scored", "n_anomalies"
    )


def _run_detectors_on_table(warehouse: Warehouse, name: str, methods: list[str]) -> int:
    """Run the methods on one table if it has enough valid rows, and return the valid row count."""
    input_df, key = read_detection_input(warehouse, name)
    try:
        features = get_numeric_features(input_df)
    except NoFeaturesError:
        return 0
    n_valid = filter_finite_rows(input_df, features).count()
    if methods and n_valid >= MIN_ROWS:
        scored_df = detect_table(
            input_df, key, features, settings=Settings(methods=tuple(methods))
        )
        flagged_df = flagged_rows(
            scored_df,
            list(dict.fromkeys([*(key or [row_number_column(input_df)]), *features])),
        )
        partitions = [f"{flagged_df.columns[0]}={method}" for method in methods]
        warehouse.replace_partitions(
            flagged_table(name), flagged_df, flagged_df.columns[:1], emptied=partitions
        )
    return n_valid
