"""Shared inputs and defaults for the queries."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewatch.operators.features import (
    profile_features,
    standardise,
    filter_finite_rows,
)
from quotewatch.operators.prices import (
    PRICE_STAT_COLUMNS,
    filter_valid_prices,
    typed_prices,
)
from quotewatch.operators.volatility import BAR_FEATURES, cast_bars
from quotewatch.plans.loads import GAS_LOAD, LoadConfig, listings_load
from quotewatch.session import checkpoint
from quotewatch.sources.feeds import GAS, VOLATILITY

# Reference year for the recent-IPO flag, fixed so that results do not depend on the current date.
AS_OF_YEAR = 2026

# Exclusive end date of the training data for models that score later rows.
TRAINING_END = date(2025, 1, 1)

HUB_MONTH_KEY = ("hub_id", "year", "month")
MONTH_FEATURES = ("year", "month", *PRICE_STAT_COLUMNS)
SCALED_MONTH_FEATURES = tuple(f"z_{name}" for name in MONTH_FEATURES)
QUOTE_FEATURES = ("day_number", "price")

LISTINGS_LOAD = listings_load(AS_OF_YEAR)


def build_derived_table(
    spark: SparkSession, data_dir: str, load: LoadConfig
) -> DataFrame:
    """Build a load's derived table without saving it."""
    return load.derived(load.feed.read(spark, data_dir))


def read_valid_gas_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the monthly gas aggregates and return the rows whose five features are all finite."""
    return filter_finite_rows(
        checkpoint(build_derived_table(spark, data_dir, GAS_LOAD)), MONTH_FEATURES
    )


def read_scaled_gas_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key columns and z-scores of the valid monthly gas aggregates."""
    monthly_df = read_valid_gas_months(spark, data_dir)
    return standardise(monthly_df, profile_features(monthly_df), "z_").select(
        *HUB_MONTH_KEY, *SCALED_MONTH_FEATURES
    )


def read_distinct_gas_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated gas records with a valid date and finite price, adding ``day_number`` (days since epoch)."""
    quotes_df = typed_prices(GAS.read(spark, data_dir)).select(
        "record_id", "hub_id", "quote_date", "price"
    )
    return (
        filter_valid_prices(quotes_df)
        .distinct()
        .withColumn("day_number", F.unix_date("quote_date"))
    )


def read_distinct_bars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return deduplicated volatility records with their typed OHLC values and the given columns."""
    return (
        cast_bars(VOLATILITY.read(spark, data_dir))
        .select("record_id", *BAR_FEATURES, *columns)
        .distinct()
    )


def landed_before(cutoff_date: date) -> Column:
    """Return a predicate for rows that landed before midnight at the start of ``cutoff_date``."""
    return F.col("landed_at") < F.lit(cutoff_date.isoformat()).cast("timestamp_ntz")


def unprefixed_result_columns(prefix: str, *names: str) -> list[Column]:
    """Return a detector's result columns, such as ``score`` and ``anomaly``, aliased without its prefix."""
    return [F.col(f"{prefix}_{name}").alias(name) for name in names]
