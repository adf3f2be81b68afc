"""Jobs downstream of loading and detection: publishing, evaluation, price moves, data repair and model reuse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotewatch.detectors.reports import select_scores_and_labels
from quotewatch.detectors.settings import WITH_EXACT_SVM
from quotewatch.detectors.store import SavedDetector
from quotewatch.detectors.tables import train, with_sample_flag
from quotewatch.operators.listings import typed_listings
from quotewatch.operators.moves import HISTORY_DAYS, HUB_DAY_KEY, MOVE_FEATURES
from quotewatch.operators.sampling import SAMPLE_SIZE, sample_rows
from quotewatch.plans.accuracy import measure_accuracy
from quotewatch.plans.moves import flag_price_moves
from quotewatch.plans.publishing import Destination, publish_feeds
from quotewatch.plans.repairs import repair_volatility
from quotewatch.queries.inputs import (
    AS_OF_YEAR,
    TRAINING_END,
    landed_before,
    unprefixed_result_columns,
)
from quotewatch.session import checkpoint
from quotewatch.sources.feeds import GAS, LISTINGS, VOLATILITY
from quotewatch.sources.warehouse import Warehouse

SCORED_LISTINGS_TABLE = "ml.listing_scores"


def catalog_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four derived tables and their LOF outliers as ORC tables, and return their column metadata."""
    return publish_feeds(
        Warehouse.scratch(spark), data_dir, Destination(format="orc"), "lof", AS_OF_YEAR
    )


def detector_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each detector at three contamination rates against reported incidents and select the best per feed."""
    return measure_accuracy(Warehouse.scratch(spark), data_dir)


def gas_price_move_job(
    spark: SparkSession, data_dir: str, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Flag anomalous daily price moves per hub, relative to the previous day, the rolling average and the market."""
    scored_df = flag_price_moves(
        Warehouse.scratch(spark), GAS.read(spark, data_dir), history_days
    )
    return scored_df.select(
        *HUB_DAY_KEY,
        "price",
        *MOVE_FEATURES,
        *unprefixed_result_columns("forest", "score", "anomaly")
    )


def volatility_repair_job(
    spark: SparkSession, data_dir: str, method: str = "lof"
) -> DataFrame:
    """Deduplicate and forward-fill daily closes per index, then compare monthly totals and labels before and after."""
    return repair_volatility(
        Warehouse.scratch(spark), VOLATILITY.read(spark, data_dir), method
    )


def saved_sample_detector_job(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = SAMPLE_SIZE,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train and save all detectors on a sample of listings that landed before ``training_end``.

    The saved detectors then score all listing records, imputing missing values with the mean.
    """
    warehouse = Warehouse.scratch(spark)
    key_cols = ["record_id"]
    feature_cols = ["market_cap", "ipo_year"]
    listings_df = checkpoint(
        typed_listings(LISTINGS.read(spark, data_dir))
        .select(*key_cols, *feature_cols, "landed_at")
        .distinct()
    )
    train_df = listings_df.filter(landed_before(training_end))
    saved_detector = SavedDetector(warehouse, "listing_sample")
    train_options = {"null_policy": "mean", "scale": True, "sample_size": sample_size}
    saved_detector.save(
        train(
            train_df, key_cols, feature_cols, **train_options, settings=WITH_EXACT_SVM
        )
    )

    scoring_input_df = with_sample_flag(
        listings_df,
        sample_rows(train_df.select(key_cols), key_cols, sample_size),
        key_cols,
        sample_size,
    )
    scored_df = (
        saved_detector.load().score(scoring_input_df).filter("forest_score is not null")
    )
    scored_df = scored_df.withColumnsRenamed(
        {"z_market_cap": "z_cap", "z_ipo_year": "z_year"}
    )
    output_cols = [*key_cols, "in_sample", "n_filled", "z_cap", "z_year"]
    return warehouse.overwrite(
        SCORED_LISTINGS_TABLE, select_scores_and_labels(scored_df, output_cols)
    )
