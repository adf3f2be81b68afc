"""Job that flags anomalous daily gas price moves."""

from pyspark.sql import DataFrame

from quotewatch.detectors.detect import detect
from quotewatch.detectors.reports import select_scores_and_labels
from quotewatch.detectors.settings import FOREST, Settings
from quotewatch.operators.moves import (
    HISTORY_DAYS,
    HUB_DAY_KEY,
    MOVE_FEATURES,
    compute_daily_prices,
    compute_price_moves,
)
from quotewatch.operators.prices import typed_prices
from quotewatch.plans.detections import report_counts
from quotewatch.plans.runs import job_run
from quotewatch.session import checkpoint
from quotewatch.sources.warehouse import Warehouse

MOVES_TABLE = "etl.natural_gas_price_moves"
SCORED_MOVES_TABLE = "ml.gas_move_anomalies"


def flag_price_moves(
    warehouse: Warehouse,
    delivered: DataFrame,
    history_days: int = HISTORY_DAYS,
    settings: Settings = FOREST,
) -> DataFrame:
    """Write the daily price moves, score them with one model across all hubs, then write and return the result.

    Logs the number of days flagged, scored, and excluded for insufficient history.
    """
    with job_run(warehouse, "gas_price_moves"):
        daily_prices_df = checkpoint(compute_daily_prices(typed_prices(delivered)))
        moves_df = warehouse.overwrite(
            MOVES_TABLE, compute_price_moves(daily_prices_df, history_days)
        )
        scored_df = select_scores_and_labels(
            detect(moves_df, HUB_DAY_KEY, MOVE_FEATURES, settings=settings),
            moves_df.columns,
        )
        saved_df = warehouse.overwrite(SCORED_MOVES_TABLE, scored_df)
        report_counts(MOVES_TABLE, daily_prices_df, saved_df)
        return saved_df
