"""Queries that ingest feed deliveries incrementally, in batch or streaming mode, and return the resulting tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewatch.detectors.detect import fit
from quotewatch.detectors.settings import CLASSIC_LOF, FOREST, Settings
from quotewatch.detectors.store import SavedDetector
from quotewatch.operators.listings import ENRICHED_COLUMNS
from quotewatch.operators.prices import PRICE_STAT_COLUMNS
from quotewatch.plans import deliveries
from quotewatch.queries.inputs import (
    AS_OF_YEAR,
    HUB_MONTH_KEY,
    TRAINING_END,
    read_distinct_bars,
    landed_before,
    unprefixed_result_columns,
)
from quotewatch.sources.feeds import GAS, VOLATILITY
from quotewatch.sources.warehouse import Warehouse
from quotewatch.streaming import scoring, tables
from quotewatch.streaming.intake import StreamJob


def gas_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    delivery_days: Sequence[date] = (date(2021, 1, 1), date(2025, 1, 1)),
) -> DataFrame:
    """Split the gas feed into batches at ``delivery_days``, and upsert each into the current quotes table."""
    warehouse = Warehouse.scratch(spark)
    pending_df = GAS.read(spark, data_dir)
    for day in sorted(delivery_days):
        deliveries.merge_gas_corrections(
            warehouse, pending_df.filter(landed_before(day)), f"until-{day}"
        )
        pending_df = pending_df.filter(~landed_before(day))
    deliveries.merge_gas_corrections(warehouse, pending_df, "latest")
    quotes_df = warehouse.read(deliveries.GAS_QUOTES_TABLE)
    return quotes_df.select(
        "hub_id", "reporter_id", "quote_date", "record_id", "price", "n_versions"
    )


def gas_monthly_incremental_refresh(
    spark: SparkSession, data_dir: str, first_load_until: date = date(2025, 12, 1)
) -> DataFrame:
    """Run an initial gas load and an incremental refresh, and report the refresh action for each hub-month."""
    warehouse = Warehouse.scratch(spark)
    gas_df = GAS.read(spark, data_dir)
    in_initial_load = landed_before(first_load_until)
    deliveries.refresh_gas_months(
        warehouse, gas_df.filter(in_initial_load), "first-load"
    )
    deliveries.refresh_gas_months(warehouse, gas_df.filter(~in_initial_load), "refresh")
    action = (
        F.when(F.col("first_delivery") > 1, "inserted")
        .when(F.col("last_delivery") > 1, "recomputed")
        .otherwise("untouched")
    )
    return warehouse.read(deliveries.GAS_MONTHS_TABLE).select(
        *HUB_MONTH_KEY, *PRICE_STAT_COLUMNS, action.alias("action")
    )


def _backfill_and_read(
    spark: SparkSession, data_dir: str, job: StreamJob, table: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    job.backfill(warehouse, job.feed.read(spark, data_dir))
    return warehouse.read(table)


def stream_gas_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the gas feed into a raw and a monthly table, and return the monthly aggregates."""
    monthly_df = _backfill_and_read(
        spark, data_dir, tables.GAS_MONTHS, deliveries.GAS_MONTHS_TABLE
    )
    return monthly_df.select(*HUB_MONTH_KEY, "n_rows", *PRICE_STAT_COLUMNS)


def stream_download_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the downloads, and return the rows from the latest valid file for each series."""
    series_df = _backfill_and_read(
        spark, data_dir, tables.DOWNLOAD_SERIES, deliveries.CURRENT_SERIES_TABLE
    )
    return series_df.select(
        "feed", "series_id", "line_no", "file_id", "quote_date", "value"
    )


def stream_volatility_weekly_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the volatility feed into weekly totals, deduplicating replayed records and including late arrivals."""
    weekly_df = _backfill_and_read(
        spark, data_dir, tables.VOLATILITY_WEEKS, deliveries.VOLATILITY_WEEKS_TABLE
    )
    return weekly_df.select(
        "index_id", "week_start", "n_closes", "total_vix_close", "n_late"
    )


def stream_listings_upsert(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Upsert the listings stream into a table with one current, enriched row per company."""
    job = tables.current_listings_stream(as_of_year)
    companies_df = _backfill_and_read(
        spark, data_dir, job, deliveries.CURRENT_LISTINGS_TABLE
    )
    return companies_df.select("symbol", "record_id", "company_name", *ENRICHED_COLUMNS)


def stream_refit_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the gas feed, refitting all detectors after each delivery, and return the alert change log."""
    events_df = _backfill_and_read(
        spark, data_dir, scoring.gas_alert_stream(), scoring.GAS_ALERT_LOG_TABLE
    )
    return events_df.select("delivery", "method", *HUB_MONTH_KEY, "event", "score")


def _stream_scores(
    spark: SparkSession,
    data_dir: str,
    model: str,
    by: list[str],
    settings: Settings,
    split: date,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    is_training = landed_before(split)
    training_df = read_distinct_bars(spark, data_dir, *by, "landed_at").filter(
        is_training
    )
    SavedDetector(warehouse, model).save(
        fit(training_df, ["record_id"], by=by, settings=settings)
    )
    scoring.bar_scoring_stream(warehouse, model).backfill(
        warehouse, VOLATILITY.read(spark, data_dir).filter(~is_training)
    )
    return warehouse.read(scoring.scored_bars_table(model))


def stream_score_forest(
    spark: SparkSession, data_dir: str, first_streamed_day: date = TRAINING_END
) -> DataFrame:
    """Fit an isolation forest on historical daily bars, and score the stream of new bars with the saved model."""
    scored_df = _stream_scores(
        spark, data_dir, "bar_forest", [], FOREST, first_streamed_day
    )
    scored_df = scored_df.filter("forest_score is not null")
    return scored_df.select(
        "record_id",
        "index_id",
        "vix_close",
        *unprefixed_result_columns("forest", "score", "cutoff", "anomaly"),
    )


def stream_score_lof_per_series(
    spark: SparkSession, data_dir: str, first_streamed_day: date = TRAINING_END
) -> DataFrame:
    """Score streamed bars with a saved LOF model per index; results are null for indices without a model."""
    scored_df = _stream_scores(
        spark, data_dir, "bar_lof", ["index_id"], CLASSIC_LOF, first_streamed_day
    )
    return scored_df.select(
        "record_id",
        "index_id",
        *unprefixed_result_columns("lof", "score", "cutoff", "anomaly"),
    )
