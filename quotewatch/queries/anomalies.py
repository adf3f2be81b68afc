"""Scheduled anomaly detection jobs that run all three detectors, and reports on their results."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewatch.detectors import reports
from quotewatch.detectors.detect import detect
from quotewatch.detectors.settings import (
    NOVELTY_LOF,
    PREFIXES,
    WITH_EXACT_SVM,
    Settings,
)
from quotewatch.detectors.tables import detect_table
from quotewatch.functions.periods import first_of_month
from quotewatch.operators.calendars import build_anomaly_calendar
from quotewatch.operators.defects import find_decimal_shifts
from quotewatch.operators.features import get_numeric_features
from quotewatch.operators.listings import get_latest_listings, typed_listings
from quotewatch.operators.ordering import ARRIVAL_ORDER
from quotewatch.operators.prices import PRICE_STAT_COLUMNS, typed_prices, year_and_month
from quotewatch.operators.sampling import SAMPLE_SIZE
from quotewatch.plans.alerts import export_labelled_rows, upsert_alerts
from quotewatch.plans.detections import (
    DETECTIONS,
    GAS_DETECTION,
    GOLD_DETECTION,
    LISTINGS_DETECTION,
)
from quotewatch.plans.dispatch import dispatch_requests
from quotewatch.plans.hourly import run_cycle, score_during_load
from quotewatch.plans.loads import (
    GAS_LOAD,
    GOLD_LOAD,
    VOLATILITY_LOAD,
    LoadConfig,
    all_loads,
)
from quotewatch.queries.inputs import (
    AS_OF_YEAR,
    HUB_MONTH_KEY,
    LISTINGS_LOAD,
    SCALED_MONTH_FEATURES,
    build_derived_table,
    landed_before,
    read_scaled_gas_months,
)
from quotewatch.session import checkpoint, run_concurrently
from quotewatch.sources.feeds import DETECTOR_REQUESTS, GAS, GOLD, LISTINGS
from quotewatch.sources.warehouse import Warehouse

CLASSIC_LOF_SETTINGS = Settings(novelty=False)

GOLD_EXPORT_TABLE = "ml.gold_labelled_rows"
GOLD_ALERTS_TABLE = "ml.gold_alerts"


def _load_and_detect(spark: SparkSession, data_dir: str, load: LoadConfig) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    detection = DETECTIONS[load.feed.name]
    load.run(warehouse, data_dir)
    detection.run(warehouse)
    return warehouse.read(detection.scored_table)


def _scored(
    spark: SparkSession,
    data_dir: str,
    load: LoadConfig,
    settings: Settings | None = None,
) -> DataFrame:
    return DETECTIONS[load.feed.name].score(
        build_derived_table(spark, data_dir, load), settings
    )


def gas_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gas feed, run the three detectors across all hub-months, and return the saved labels."""
    return _load_and_detect(spark, data_dir, GAS_LOAD)


def gold_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold feed, run the three detectors on monthly prices per market, and return the saved labels."""
    return _load_and_detect(spark, data_dir, GOLD_LOAD)


def volatility_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the volatility feed, run the three detectors on monthly totals per index, and return the saved labels."""
    return _load_and_detect(spark, data_dir, VOLATILITY_LOAD)


def listings_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listings, run the three detectors across all records, and return the saved labels."""
    return _load_and_detect(spark, data_dir, LISTINGS_LOAD)


def hourly_refresh_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one full load and detection cycle, and list the twelve output tables."""
    cycle = run_cycle(Warehouse.scratch(spark), data_dir, as_of_year=AS_OF_YEAR)
    cycle.raise_failures()
    return cycle.tables


def detector_request_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four derived tables, and dispatch each request to run a named detector on a named table."""
    warehouse = Warehouse.scratch(spark)

    def write_derived_table(load: LoadConfig) -> None:
        warehouse.overwrite(
            load.derived_table, build_derived_table(spark, data_dir, load)
        )

    run_concurrently(
        spark,
        [partial(write_derived_table, load) for load in all_loads(AS_OF_YEAR).values()],
    )
    return dispatch_requests(
        warehouse, DETECTOR_REQUESTS.read(spark, data_dir), allowed=warehouse.tables()
    )


def detect_during_overwrite(
    spark: SparkSession, data_dir: str, earlier_load_until: date = date(2025, 12, 1)
) -> DataFrame:
    """Score a snapshot of the gas table from an earlier load while a full load overwrites the table.

    All returned rows come from a single snapshot, ``version_scored``; ``version_now`` is the current table version.
    """
    warehouse = Warehouse.scratch(spark)
    GAS_LOAD.run(
        warehouse, GAS.read(spark, data_dir).filter(landed_before(earlier_load_until))
    )
    version_scored = score_during_load(warehouse, GAS_LOAD, data_dir)
    versions = {
        "version_scored": version_scored,
        "version_now": warehouse.version(GAS_LOAD.derived_table).number,
    }
    return warehouse.read(GAS_DETECTION.scored_table).withColumns(
        {name: F.lit(n) for name, n in versions.items()}
    )


def sample_fit_score_all(
    spark: SparkSession, data_dir: str, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Fit the three detectors on a sample of the hub-months, and score the full table."""
    monthly_df = build_derived_table(spark, data_dir, GAS_LOAD)
    scored_df = detect_table(
        monthly_df, HUB_MONTH_KEY, sample_size=sample_size, settings=WITH_EXACT_SVM
    )
    return reports.select_scores_and_labels(
        scored_df, [*monthly_df.columns, "in_sample"]
    )


def detect_with_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each company's latest market cap and IPO year after mean imputation and standardisation."""
    features = ["market_cap", "ipo_year"]
    listings_df = typed_listings(LISTINGS.read(spark, data_dir))
    latest_df = get_latest_listings(
        listings_df.select("symbol", *features, *ARRIVAL_ORDER)
    )
    scored_df = detect_table(
        latest_df,
        ["record_id"],
        features,
        null_policy="mean",
        scale=True,
        settings=CLASSIC_LOF_SETTINGS,
    )
    scored_df = scored_df.withColumnsRenamed(
        {"z_market_cap": "z_cap", "z_ipo_year": "z_year"}
    )
    return reports.select_scores_and_labels(
        scored_df, ["symbol", "record_id", "z_cap", "z_year"]
    )


def detection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scored, excluded and flagged months per gold market and method."""
    monthly_df = checkpoint(build_derived_table(spark, data_dir, GOLD_LOAD))
    return reports.detection_counts(
        monthly_df, GOLD_DETECTION.score(monthly_df), GOLD_DETECTION.by
    )


def flagged_rows_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scored gold months split by anomaly label, and return each method's anomalies."""
    scored_df = _scored(spark, data_dir, GOLD_LOAD)
    columns = [*GOLD_DETECTION.key, *PRICE_STAT_COLUMNS]
    return export_labelled_rows(
        Warehouse.scratch(spark), GOLD_EXPORT_TABLE, scored_df, columns
    )


def method_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each standardised hub-month by majority vote; consensus requires at least two of the three detectors."""
    scored_df = detect(
        read_scaled_gas_months(spark, data_dir),
        HUB_MONTH_KEY,
        SCALED_MONTH_FEATURES,
        settings=CLASSIC_LOF_SETTINGS,
    )
    votes_df = reports.with_votes(scored_df)
    label_columns = map(reports.label_of, reports.get_scored_methods(votes_df))
    return votes_df.select(
        *HUB_MONTH_KEY,
        "forest_score",
        "svm_score",
        *label_columns,
        "votes",
        "consensus",
    )


def method_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between the detectors on the monthly volatility totals they flag."""
    return reports.method_agreement(_scored(spark, data_dir, VOLATILITY_LOAD))


def detector_fault_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's precision and recall for hub-months that contain a decimal shift error."""
    decimal_shifts_df = find_decimal_shifts(
        typed_prices(GAS.read(spark, data_dir)), GAS.series
    )
    return reports.compute_precision_recall(
        _scored(spark, data_dir, GAS_LOAD),
        decimal_shifts_df.select(GAS.series, *year_and_month()),
    )


def top_anomalies(spark: SparkSession, data_dir: str, n_rows: int = 50) -> DataFrame:
    """Rank the most anomalous listing records per method, including their symbol and company name."""
    detection = replace(LISTINGS_DETECTION, carried=("symbol", "company_name"))
    scored_df = detection.score(build_derived_table(spark, data_dir, LISTINGS_LOAD))
    return reports.strangest_rows(
        scored_df, detection.key, [*detection.carried, "market_cap", "ipo_year"], n_rows
    )


def anomaly_join_back(
    spark: SparkSession, data_dir: str, method: str = "lof"
) -> DataFrame:
    """Join each hub-month's score and label back to its source daily quotes."""
    settings = Settings(methods=(method,))
    quotes_df = typed_prices(GAS.read(spark, data_dir)).select(
        "record_id", "hub_id", "quote_date", "price"
    )
    keyed_df = quotes_df.select("*", *year_and_month())
    joined_df = reports.join_scores_to_source(
        keyed_df,
        _scored(spark, data_dir, GAS_LOAD, settings),
        HUB_MONTH_KEY,
        *settings.methods,
    )
    return joined_df.selectExpr(
        *quotes_df.columns, "score as month_score", "anomaly as month_anomaly"
    )


def anomaly_scatter_bins(
    spark: SparkSession, data_dir: str, axes: Sequence[str] | None = None
) -> DataFrame:
    """Bin the scored listing records for a scatter plot of two features, by default the first two."""
    listings_df = build_derived_table(spark, data_dir, LISTINGS_LOAD)
    return reports.scatter_bins(
        LISTINGS_DETECTION.score(listings_df), axes or get_numeric_features(listings_df)
    )


def cross_feed_anomaly_calendar(
    spark: SparkSession, data_dir: str, method: str = "lof"
) -> DataFrame:
    """Count the gas, gold and volatility series flagged by the given method in each month."""
    settings = Settings(methods=(method,))
    loads = (GAS_LOAD, GOLD_LOAD, VOLATILITY_LOAD)
    scored_dfs = run_concurrently(
        spark, [partial(_scored, spark, data_dir, load, settings) for load in loads]
    )
    label_column = f"{PREFIXES[settings.methods[0]]}_anomaly"
    return build_anomaly_calendar(
        {load.feed.name: df for load, df in zip(loads, scored_dfs)}, label_column
    )


def anomaly_table_merge(
    spark: SparkSession, data_dir: str, earlier_run_until: date = date(2025, 7, 1)
) -> DataFrame:
    """Upsert gold alerts from two successive local outlier factor runs, with status ``new``, ``kept`` or ``cleared``."""
    warehouse = Warehouse.scratch(spark)
    gold_df = GOLD.read(spark, data_dir)
    for run_id, input_df in {
        "earlier": gold_df.filter(landed_before(earlier_run_until)),
        "later": gold_df,
    }.items():
        scored_df = GOLD_DETECTION.score(GOLD_LOAD.derived(input_df), NOVELTY_LOF)
        upsert_alerts(
            warehouse, GOLD_ALERTS_TABLE, scored_df, GOLD_DETECTION.key, "lof", run_id
        )
    return warehouse.read(GOLD_ALERTS_TABLE)


def anomaly_episodes(
    spark: SparkSession, data_dir: str, method: str = "lof"
) -> DataFrame:
    """Group each gold market's consecutive flagged months into episodes, with their duration and peak score."""
    settings = Settings(methods=(method,))
    month_start = first_of_month(F.col("year"), F.col("month"))
    return reports.find_anomaly_episodes(
        _scored(spark, data_dir, GOLD_LOAD, settings),
        GOLD_DETECTION.by,
        month_start,
        *settings.methods,
    )
