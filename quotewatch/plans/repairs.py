"""Job that deduplicates and forward-fills daily volatility data to separate market anomalies from data quality issues."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.reports import label_of, score_of
from quotewatch.operators.volatility import (
    clean_bars,
    monthly_totals,
    forward_fill_closes,
)
from quotewatch.plans.detections import VOLATILITY_DETECTION
from quotewatch.plans.runs import job_run
from quotewatch.session import checkpoint, run_concurrently
from quotewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPAIRED_DAYS_TABLE = "etl.vix_repaired_daily"
REPAIRED_MONTHS_TABLE = "ml.vix_repaired_anomalies"


def repair_volatility(
    warehouse: Warehouse, delivered: DataFrame, method: str = "lof"
) -> DataFrame:
    """Write the repaired daily data, then write and return the monthly totals and labels before and after repair.

    Logs the number of anomalies that were cleared, retained and newly detected after the repair.
    """
    key = list(VOLATILITY_DETECTION.key)
    settings = replace(VOLATILITY_DETECTION.settings, methods=(method,))
    result_columns = [
        get_column(settings.methods[0]) for get_column in (score_of, label_of)
    ]

    def score_months(monthly_df: DataFrame) -> DataFrame:
        monthly_df = checkpoint(monthly_df)
        scored_df = VOLATILITY_DETECTION.score(
            monthly_df.select(*key, "total_vix_close"), settings
        )
        return monthly_df.join(
            scored_df.select(*key, *result_columns).toDF(*key, "score", "anomaly"),
            key,
            "left",
        )

    with job_run(warehouse, "volatility_repair"):
        bars_df = clean_bars(delivered)
        repaired_totals_df = (
            warehouse.overwrite(REPAIRED_DAYS_TABLE, forward_fill_closes(bars_df))
            .groupBy(key)
            .agg(
                F.count("*").cast("int").alias("n_days"),
                F.count_if("is_filled").cast("int").alias("n_filled"),
                F.sum("vix_close").alias("total_vix_close"),
            )
        )
        tasks = [
            partial(score_months, monthly_df)
            for monthly_df in (repaired_totals_df, monthly_totals(bars_df))
        ]
        repaired_df, original_df = run_concurrently(warehouse.spark, tasks)
        original_df = original_df.drop("score").toDF(
            *key, "loaded_total", "loaded_anomaly"
        )
        comparison_df = repaired_df.withColumnRenamed(
            "total_vix_close", "repaired_total"
        ).join(original_df, key, "left")
        saved_df = warehouse.overwrite(REPAIRED_MONTHS_TABLE, comparison_df)
        was_anomaly, is_anomaly = (
            F.col(name).eqNullSafe(1) for name in ("loaded_anomaly", "anomaly")
        )
        counts = saved_df.agg(
            *map(
                F.count_if,
                (
                    was_anomaly & ~is_anomaly,
                    was_anomaly & is_anomaly,
                    ~was_anomaly & is_anomaly,
                ),
            )
        ).first()
        log.info("The repair cleared %d anomalies, kept %d and revealed %d", *counts)
        return saved_df
