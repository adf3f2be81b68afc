"""Queries for feature preparation, sampling and converting anomaly scores to labels."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewatch.operators import features
from quotewatch.operators.contamination import (
    DEFAULT_CONTAMINATION,
    approximate_cutoffs,
    label_by_contamination,
)
from quotewatch.operators.listings import typed_listings
from quotewatch.operators.prices import typed_prices
from quotewatch.operators.sampling import SAMPLE_SIZE, SEED, sample_rows
from quotewatch.plans.loads import GAS_LOAD, all_loads
from quotewatch.queries.inputs import (
    AS_OF_YEAR,
    HUB_MONTH_KEY,
    MONTH_FEATURES,
    SCALED_MONTH_FEATURES,
    build_derived_table,
    read_valid_gas_months,
)
from quotewatch.session import checkpoint, run_concurrently
from quotewatch.sources.feeds import GAS, LISTINGS, MARKET_FEEDS, Feed
from quotewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

GAS_SCALING_TABLE = "ml.gas_feature_scaling"


def numeric_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and ranges for the numeric columns of each derived table."""
    profile_dfs = [
        features.profile_features(build_derived_table(spark, data_dir, load)).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed, load in all_loads(AS_OF_YEAR).items()
    ]
    return reduce(DataFrame.union, profile_dfs)


def feature_null_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market cap and IPO year of listing records under each null-handling policy."""
    feature_cols = ["market_cap", "ipo_year"]
    listings_df = checkpoint(
        typed_listings(LISTINGS.read(spark, data_dir))
        .select("record_id", *feature_cols)
        .distinct()
    )
    for summary_row in features.summarise_null_policies(
        listings_df, feature_cols
    ).collect():
        log.info("Policy %s drops %d rows and fills %d values", *summary_row)
    policy_dfs = [
        features.apply_null_policy(listings_df, feature_cols, policy).select(
            F.lit(policy).alias("policy"), "*"
        )
        for policy in features.NULL_POLICIES
    ]
    return reduce(DataFrame.union, policy_dfs)


def feature_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the monthly gas features and save their means and standard deviations for scaling new rows."""
    monthly_df = read_valid_gas_months(spark, data_dir)
    scaling_df = Warehouse.scratch(spark).overwrite(
        GAS_SCALING_TABLE, features.profile_features(monthly_df)
    )
    return features.standardise(monthly_df, scaling_df, "z_").select(
        *HUB_MONTH_KEY, *SCALED_MONTH_FEATURES
    )


def kernel_gamma_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-class SVM kernel gamma from the monthly gas features, per hub and overall (null hub)."""
    monthly_df = features.filter_finite_rows(
        build_derived_table(spark, data_dir, GAS_LOAD), MONTH_FEATURES
    )
    feature_vector = F.array(*[F.col(name).cast("double") for name in MONTH_FEATURES])
    return features.compute_kernel_gammas(
        monthly_df, feature_vector, GAS.series, overall=True
    )


def training_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a reproducible uniform sample of each feed's distinct records."""

    def sample_feed(feed: Feed) -> DataFrame:
        sample_df = sample_rows(
            feed.read(spark, data_dir).select("record_id", "landed_at"),
            ["record_id"],
            size,
            seed,
        )
        return sample_df.select(F.lit(feed.dataset).alias("table_name"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(sample_feed, feed) for feed in MARKET_FEEDS]),
    )


def _gas_scores(
    spark: SparkSession, data_dir: str, score: str, *columns: str
) -> DataFrame:
    prices_df = typed_prices(GAS.read(spark, data_dir))
    scores_df = prices_df.select(
        "record_id", *columns, F.col(score).cast("double").alias("score")
    )
    return features.filter_finite_rows(scores_df, ["score"]).distinct()


def contamination_labels_exact(
    spark: SparkSession,
    data_dir: str,
    score: str = "price",
    contamination: float = DEFAULT_CONTAMINATION,
) -> DataFrame:
    """Label gas records as anomalies when their ``score`` column exceeds the exact contamination cutoff."""
    return label_by_contamination(
        _gas_scores(spark, data_dir, score), "score", contamination
    )


def contamination_cutoff_approx(
    spark: SparkSession,
    data_dir: str,
    score: str = "price",
    contamination: float = DEFAULT_CONTAMINATION,
) -> DataFrame:
    """Estimate the contamination cutoff of a gas column per hub and overall, and count the flagged records."""
    return approximate_cutoffs(
        _gas_scores(spark, data_dir, score, GAS.series),
        "score",
        GAS.series,
        contamination,
    )
