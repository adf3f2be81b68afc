"""Queries for individual detectors: whole-table, per-series and out-of-sample scoring."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewatch.detectors.detect import FittedDetector, detect, fit
from quotewatch.detectors.explanations import explain_outliers
from quotewatch.detectors.forest import NODE_SCHEMA
from quotewatch.detectors.neighbours.peers import nearest_neighbours, neighbour_lists
from quotewatch.detectors.reports import measure_drift
from quotewatch.detectors.settings import CLASSIC_LOF, FOREST, NOVELTY_LOF, SVM
from quotewatch.detectors.store import SavedDetector
from quotewatch.detectors.tables import detect_table
from quotewatch.detectors.tuning import sweep_parameters
from quotewatch.operators.features import get_numeric_features, filter_finite_rows
from quotewatch.operators.prices import PRICE_STAT_COLUMNS
from quotewatch.operators.volatility import BAR_FEATURES
from quotewatch.plans.detections import VOLATILITY_DETECTION, report_counts
from quotewatch.plans.loads import GAS_LOAD, VOLATILITY_LOAD
from quotewatch.queries.inputs import (
    HUB_MONTH_KEY,
    LISTINGS_LOAD,
    MONTH_FEATURES,
    QUOTE_FEATURES,
    SCALED_MONTH_FEATURES,
    TRAINING_END,
    build_derived_table,
    read_distinct_bars,
    read_distinct_gas_quotes,
    landed_before,
    unprefixed_result_columns,
    read_scaled_gas_months,
    read_valid_gas_months,
)
from quotewatch.session import checkpoint, no_rows
from quotewatch.sources.warehouse import Warehouse

EMBEDDING_WIDTH = 64


def _save_detector(
    spark: SparkSession, name: str, detector: FittedDetector
) -> SavedDetector:
    saved_detector = SavedDetector(Warehouse.scratch(spark), name)
    saved_detector.save(detector)
    return saved_detector


def forest_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every daily bar with a single isolation forest and flag the most anomalous 5%."""
    scored_df = detect(
        read_distinct_bars(spark, data_dir), ["record_id"], settings=FOREST
    )
    return scored_df.select(
        "record_id",
        *BAR_FEATURES,
        *unprefixed_result_columns("forest", "score", "cutoff", "anomaly"),
    )


def forest_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily gas quotes on date and price with one isolation forest per hub."""
    scored_df = detect(
        read_distinct_gas_quotes(spark, data_dir),
        ["record_id"],
        QUOTE_FEATURES,
        ["hub_id"],
        FOREST,
    )
    return scored_df.select(
        "record_id",
        "hub_id",
        "quote_date",
        "price",
        *unprefixed_result_columns("forest", "score", "anomaly"),
    )


def forest_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the hub-months, save it, and return its node table."""
    detector = fit(
        build_derived_table(spark, data_dir, GAS_LOAD), HUB_MONTH_KEY, settings=FOREST
    )
    nodes_df = (
        _save_detector(spark, "gas_month_forest", detector)
        .tables()
        .get("isolation_forest/nodes")
    )
    return no_rows(spark, NODE_SCHEMA) if nodes_df is None else nodes_df.drop("series")


def forest_score_new_rows(
    spark: SparkSession, data_dir: str, first_new_year: int = TRAINING_END.year
) -> DataFrame:
    """Fit an isolation forest on historical hub-month prices, and score new hub-months with the saved model."""
    monthly_df = read_valid_gas_months(spark, data_dir)
    is_new = F.col("year") >= first_new_year
    saved_detector = _save_detector(
        spark,
        "gas_price_forest",
        fit(
            monthly_df.filter(~is_new),
            HUB_MONTH_KEY,
            PRICE_STAT_COLUMNS,
            settings=FOREST,
        ),
    )
    scored_df = (
        saved_detector.load()
        .score(monthly_df.filter(is_new))
        .filter("forest_score is not null")
    )
    return scored_df.select(
        *HUB_MONTH_KEY,
        *PRICE_STAT_COLUMNS,
        *unprefixed_result_columns("forest", "score", "cutoff", "anomaly"),
    )


def forest_keyless_table(
    spark: SparkSession, data_dir: str, dataset: str = "lineitem"
) -> DataFrame:
    """Run the default detector on all numeric columns of a keyless dataset, using row numbers as a surrogate key."""
    df = spark.read.parquet(f"{data_dir}/{dataset}.parquet")
    df = df.select(*get_numeric_features(df))
    scored_df = detect_table(df)
    report_counts(dataset, df, scored_df)
    return scored_df.select(
        "row_no", *df.columns, *unprefixed_result_columns("forest", "score", "anomaly")
    )


def svm_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single one-class SVM on all daily bars, and score each against its decision boundary."""
    scored_df = detect(read_distinct_bars(spark, data_dir), ["record_id"], settings=SVM)
    return scored_df.select(
        "record_id",
        *BAR_FEATURES,
        *unprefixed_result_columns("svm", "score", "anomaly"),
    )


def svm_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-class SVM on each hub's monthly prices with the exact solver, and return weights, scores and labels."""
    monthly_df = filter_finite_rows(
        build_derived_table(spark, data_dir, GAS_LOAD), MONTH_FEATURES
    )
    scored_df = detect(
        monthly_df,
        HUB_MONTH_KEY,
        PRICE_STAT_COLUMNS,
        ["hub_id"],
        replace(SVM, svm_solver="exact"),
    )
    return scored_df.select(
        *HUB_MONTH_KEY,
        *PRICE_STAT_COLUMNS,
        *unprefixed_result_columns("svm", "gamma", "weight", "score", "anomaly"),
    )


def svm_score_new_rows(
    spark: SparkSession, data_dir: str, first_new_day: date = TRAINING_END
) -> DataFrame:
    """Fit a one-class SVM on historical daily bars, and score new bars with the saved model."""
    bars_df = checkpoint(read_distinct_bars(spark, data_dir, "index_id", "quote_date"))
    is_new = F.col("quote_date") >= first_new_day
    saved_detector = _save_detector(
        spark, "bar_svm", fit(bars_df.filter(~is_new), ["record_id"], settings=SVM)
    )
    scored_df = (
        saved_detector.load()
        .score(bars_df.filter(is_new))
        .filter("svm_score is not null")
    )
    return scored_df.select(
        "record_id",
        "index_id",
        "quote_date",
        *unprefixed_result_columns("svm", "score", "anomaly"),
    )


def nearest_neighbours_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hub-month's 20 exact nearest neighbours, which determine its local outlier factor (LOF)."""
    return nearest_neighbours(
        build_derived_table(spark, data_dir, GAS_LOAD), HUB_MONTH_KEY, MONTH_FEATURES
    )


def nearest_neighbours_approx(
    spark: SparkSession, data_dir: str, recall: float = 0.97
) -> DataFrame:
    """List 20 approximate nearest neighbours for each daily bar, targeting the given ``recall``."""
    bars_df = read_distinct_bars(spark, data_dir)
    return neighbour_lists(
        bars_df, "record_id", BAR_FEATURES, replace(CLASSIC_LOF, recall=recall)
    )


def lof_classic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hub-month's exact LOF score on standardised features, and flag the top 5%."""
    scored_df = detect(
        read_scaled_gas_months(spark, data_dir),
        HUB_MONTH_KEY,
        SCALED_MONTH_FEATURES,
        settings=CLASSIC_LOF,
    )
    return scored_df.select(
        *HUB_MONTH_KEY,
        *unprefixed_result_columns("lof", "radius", "score", "cutoff", "anomaly"),
    )


def lof_novelty_self_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit LOF on all monthly volatility totals, and score the training rows in novelty mode."""
    monthly_df = build_derived_table(spark, data_dir, VOLATILITY_LOAD)
    scored_df = detect(monthly_df, VOLATILITY_DETECTION.key, settings=NOVELTY_LOF)
    return scored_df.select(
        *monthly_df.columns,
        *unprefixed_result_columns("lof", "score", "cutoff", "anomaly"),
    )


def lof_score_new_rows(
    spark: SparkSession, data_dir: str, first_new_day: date = TRAINING_END
) -> DataFrame:
    """Fit LOF on historical listing records, and score new records with the saved model."""
    listings_df = build_derived_table(spark, data_dir, LISTINGS_LOAD)
    distinct_df = checkpoint(
        listings_df.select(
            "record_id", *get_numeric_features(listings_df), "landed_at"
        ).distinct()
    )
    is_training = landed_before(first_new_day)
    saved_detector = _save_detector(
        spark,
        "listing_lof",
        fit(distinct_df.filter(is_training), ["record_id"], settings=CLASSIC_LOF),
    )
    scored_df = (
        saved_detector.load()
        .score(distinct_df.filter(~is_training))
        .filter("lof_score is not null")
    )
    return scored_df.select(
        "record_id",
        "market_cap",
        "ipo_year",
        *unprefixed_result_columns("lof", "score", "cutoff", "anomaly"),
    )


def lof_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score daily gas quotes on date and price with one LOF model per hub."""
    scored_df = detect(
        read_distinct_gas_quotes(spark, data_dir),
        ["record_id"],
        QUOTE_FEATURES,
        ["hub_id"],
        CLASSIC_LOF,
    )
    return scored_df.select(
        "record_id",
        "hub_id",
        "quote_date",
        "price",
        *unprefixed_result_columns("lof", "score", "anomaly"),
    )


def _estimate_lof_scores(rows: DataFrame, key: str, recall: float) -> DataFrame:
    """Estimate classic LOF scores and apply the cutoff without a tolerance, as estimates have no exact ties to preserve."""
    scored_df = detect(rows, [key], settings=replace(CLASSIC_LOF, recall=recall))
    return scored_df.withColumn(
        "lof_anomaly", (F.col("lof_score") > F.col("lof_cutoff")).cast("int")
    )


def lof_approx(spark: SparkSession, data_dir: str, recall: float = 0.99) -> DataFrame:
    """Estimate each daily bar's LOF score using approximate nearest neighbour search."""
    scored_df = _estimate_lof_scores(
        read_distinct_bars(spark, data_dir), "record_id", recall
    )
    return scored_df.select(
        "record_id",
        *BAR_FEATURES,
        *unprefixed_result_columns("lof", "score", "anomaly"),
    )


def lof_wide_features(
    spark: SparkSession, data_dir: str, recall: float = 0.995
) -> DataFrame:
    """Estimate LOF scores for embeddings, using their 64 dimensions as features.

    Scores fall in a narrow range in high dimensions, so ranking them correctly requires high recall.
    """
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet").filter(
        F.size("embedding") == EMBEDDING_WIDTH
    )
    features_df = embeddings_df.selectExpr(
        "vec_id", *[f"get(embedding, {i}) as x{i}" for i in range(EMBEDDING_WIDTH)]
    )
    return _estimate_lof_scores(features_df, "vec_id", recall).select(
        "vec_id", *unprefixed_result_columns("lof", "score", "anomaly")
    )


def lof_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the flagged hub-months change with the number of neighbours and the contamination."""
    return sweep_parameters(
        read_scaled_gas_months(spark, data_dir), HUB_MONTH_KEY, SCALED_MONTH_FEATURES
    )


def anomaly_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each hub-month flagged by classic LOF deviates from its neighbours on each standardised feature."""
    return explain_outliers(
        read_scaled_gas_months(spark, data_dir), HUB_MONTH_KEY, SCALED_MONTH_FEATURES
    )


def model_drift_report(
    spark: SparkSession, data_dir: str, first_new_year: int = TRAINING_END.year
) -> DataFrame:
    """Fit all detectors on historical hub-month prices, and report monthly drift to show when each needs refitting."""
    monthly_df = read_valid_gas_months(spark, data_dir)
    is_new = F.col("year") >= first_new_year
    detector = fit(monthly_df.filter(~is_new), HUB_MONTH_KEY, PRICE_STAT_COLUMNS)
    return measure_drift(
        detector.score(monthly_df.filter(is_new)),
        ["year", "month"],
        detector.settings.contamination,
    )
