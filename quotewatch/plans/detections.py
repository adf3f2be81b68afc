"""The four scheduled detection jobs, each of which scores a feed's derived table with all three methods."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from quotewatch.detectors.detect import detect
from quotewatch.detectors.reports import (
    detection_counts,
    label_of,
    get_scored_methods,
    select_scores_and_labels,
)
from quotewatch.detectors.settings import DEFAULT_SETTINGS, WITH_EXACT_SVM, Settings
from quotewatch.operators.features import get_numeric_features
from quotewatch.plans.loads import GAS_LOAD, GOLD_LOAD, VOLATILITY_LOAD, listings_load
from quotewatch.plans.runs import job_run
from quotewatch.session import run_concurrently
from quotewatch.sources.warehouse import TableVersion, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DetectionConfig:
    """Configuration for scoring one derived table.

    Attributes:
        feed: The feed name.
        input_table: The table to score. All its numeric columns except identifiers are features.
        scored_table: Output table for all scored rows, flagged or not.
        key: Columns that uniquely identify a row.
        by: Columns that identify a monthly series. One model is fit per series, as their levels are not comparable.
        carried: Passthrough columns to include alongside the key.
        has_copies: Whether the input may contain duplicate rows and needs deduplication.
        settings: Default detector settings, used unless the caller overrides them.
    """

    feed: str
    input_table: str
    scored_table: str
    key: tuple[str, ...]
    by: tuple[str, ...] = ()
    carried: tuple[str, ...] = ()
    has_copies: bool = False
    settings: Settings = DEFAULT_SETTINGS

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the key, passthrough and feature columns, with one row per key."""
        selected_df = df.select(
            *dict.fromkeys([*self.key, *self.carried, *get_numeric_features(df)])
        )
        return selected_df.distinct() if self.has_copies else selected_df

    def score(self, df: DataFrame, settings: Settings | None = None) -> DataFrame:
        """Return the valid candidate rows with each method's score and label, without writing any tables."""
        candidates_df = self.candidates(df)
        scored_df = detect(
            candidates_df,
            self.key,
            get_numeric_features(df),
            self.by,
            settings or self.settings,
        )
        return select_scores_and_labels(scored_df, candidates_df.columns)

    def run(
        self,
        warehouse: Warehouse,
        settings: Settings | None = None,
        version: TableVersion | None = None,
    ) -> list[Row]:
        """Score a version of the input table (current by default), write the result and return per-method counts.

        Scored row counts are collected as observed metrics during the write.
        """

        def score_and_save() -> dict[str, int]:
            scored_df = self.score(input_df, settings)
            observation = Observation()
            anomaly_counts = [
                F.count_if(label_of(method) == 1).alias(method)
                for method in get_scored_methods(scored_df)
            ]
            warehouse.overwrite(
                self.scored_table,
                scored_df.observe(
                    observation, F.count("*").alias("scored"), *anomaly_counts
                ),
            )
            return observation.get

        with job_run(warehouse, f"{self.feed}_detection"):
            input_df = warehouse.read(self.input_table, version)
            deduplicated_df = (
                input_df.select(*self.key).distinct() if self.has_copies else input_df
            )
            counts, n_rows = run_concurrently(
                warehouse.spark, [score_and_save, deduplicated_df.count]
            )
        n_scored = counts.pop("scored")
        totals = {
            "n_rows": n_rows,
            "n_scored": n_scored,
            "n_left_out": n_rows - n_scored,
        }
        return _log_counts(
            self.input_table,
            [Row(method=name, **totals, n_anomalies=n) for name, n in counts.items()],
        )


GAS_DETECTION = DetectionConfig(
    "gas", GAS_LOAD.derived_table, "ml.gas_anomalies", ("hub_id", "year", "month")
)
GOLD_DETECTION = DetectionConfig(
    "gold",
    GOLD_LOAD.derived_table,
    "ml.gold_anomalies",
    ("market_id", "year", "month"),
    by=("market_id",),
    settings=WITH_EXACT_SVM,
)
VOLATILITY_DETECTION = DetectionConfig(
    "volatility",
    VOLATILITY_LOAD.derived_table,
    "ml.vix_anomalies",
    ("index_id", "month"),
    by=("index_id",),
    settings=WITH_EXACT_SVM,
)
LISTINGS_DETECTION = DetectionConfig(
    "listings",
    listings_load().derived_table,
    "ml.nasdaq_anomalies",
    ("record_id",),
    carried=("symbol",),
    has_copies=True,
)
DETECTIONS = {
    config.feed: config
    for config in (
        GAS_DETECTION,
        GOLD_DETECTION,
        VOLATILITY_DETECTION,
        LISTINGS_DETECTION,
    )
}


def report_counts(
    table_name: str, input_df: DataFrame, scored_df: DataFrame
) -> list[Row]:
    """Log and return the flagged, scored and excluded row counts, with one row per method."""
    return _log_counts(table_name, detection_counts(input_df, scored_df).collect())


def _log_counts(table_name: str, counts: list[Row]) -> list[Row]:
    for row in counts:
        metrics = row.n_anomalies, row.n_scored, row.n_left_out
        log.info(
            "%s: %s flagged %d of %d rows; %d left out",
            table_name,
            row.method,
            *metrics,
        )
    return counts
