"""Queries that load, clean and aggregate the four market feeds."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewatch.functions.periods import GRAINS
from quotewatch.operators import defects, listings, prices, volatility
from quotewatch.operators.calendars import build_monthly_panel
from quotewatch.operators.ordering import ARRIVAL_ORDER
from quotewatch.operators.quality import count_cast_failures
from quotewatch.plans import loads
from quotewatch.plans.loads import GAS_LOAD, GOLD_LOAD, VOLATILITY_LOAD, LoadConfig
from quotewatch.queries.inputs import (
    AS_OF_YEAR,
    build_derived_table,
    read_distinct_bars,
)
from quotewatch.sources.feeds import GAS, LISTINGS, MARKET_FEEDS, VOLATILITY
from quotewatch.sources.warehouse import Warehouse


def _run_load_and_read(
    spark: SparkSession, data_dir: str, load: LoadConfig
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load.run(warehouse, data_dir)
    return warehouse.read(load.derived_table)


def gas_price_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily gas prices and return the saved average, maximum and minimum price per hub and month."""
    return _run_load_and_read(spark, data_dir, GAS_LOAD)


def gold_price_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold prices and return the saved average, maximum and minimum price per market and month."""
    return _run_load_and_read(spark, data_dir, GOLD_LOAD)


def volatility_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the volatility bars and return the saved sum of closing values per index and month."""
    return _run_load_and_read(spark, data_dir, VOLATILITY_LOAD)


def listings_etl(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Load the listings and return every saved row with its market cap, market cap category and recent-IPO flag."""
    enriched_df = _run_load_and_read(spark, data_dir, loads.listings_load(as_of_year))
    return enriched_df.select(
        "record_id", "symbol", "company_name", "sector", *listings.ENRICHED_COLUMNS
    )


def price_raw_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date and price of every gas row, converting unparseable values to null."""
    return prices.typed_prices(GAS.read(spark, data_dir)).drop("landed_at")


def volatility_daily_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the date and close of every volatility row, add ``month`` and drop ``vix_open``."""
    return volatility.clean_bars(VOLATILITY.read(spark, data_dir)).drop("landed_at")


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparseable, non-finite and valid values of every typed feed column."""
    report_dfs = [
        count_cast_failures(feed.read(spark, data_dir)).select(
            F.lit(feed.dataset).alias("table_name"), "*"
        )
        for feed in MARKET_FEEDS
    ]
    return reduce(DataFrame.union, report_dfs)


def stuck_price_runs(
    spark: SparkSession, data_dir: str, shortest: int = defects.MIN_STALE_RUN_DAYS
) -> DataFrame:
    """Find runs of unchanged gas prices per hub and reporter, which indicate a stale feed."""
    return defects.find_stale_price_runs(
        prices.typed_prices(GAS.read(spark, data_dir)),
        ["hub_id", "reporter_id"],
        shortest,
    )


def slipped_decimal_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gas records with a misplaced decimal point, each of which makes its whole month look anomalous."""
    return defects.find_decimal_shifts(
        prices.typed_prices(GAS.read(spark, data_dir)), GAS.series
    )


def bar_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inconsistent OHLC bars per index, such as those whose high is below their low."""
    return defects.count_invalid_bars(read_distinct_bars(spark, data_dir, "index_id"))


def volatility_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the count and sum of closing values per index and week."""
    return loads.save_weekly_volatility(
        Warehouse.scratch(spark), VOLATILITY.read(spark, data_dir)
    )


def volatility_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate days in each monthly total so they are not mistaken for market anomalies."""
    return volatility.compute_month_coverage(
        volatility.clean_bars(VOLATILITY.read(spark, data_dir))
    )


def price_multi_grain(
    spark: SparkSession, data_dir: str, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Aggregate each hub's finite prices at several calendar grains."""
    return prices.aggregate_prices_by_grain(
        prices.typed_prices(GAS.read(spark, data_dir)), GAS.series, grains
    )


def price_date_range_monthly(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2021, 3, 15),
    last: date = date(2023, 9, 14),
) -> DataFrame:
    """Save the gas prices partitioned by year and return monthly aggregates across all hubs for a date range."""
    partitioned_df = loads.save_gas_by_year(
        Warehouse.scratch(spark), GAS.read(spark, data_dir)
    )
    monthly_df = prices.aggregate_monthly_across_series(
        prices.filter_date_range(partitioned_df, first, last), GAS.series
    )
    return monthly_df.withColumnRenamed("n_series", "n_hubs")


def cross_feed_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly panel of the gas, gold and volatility feeds with each feed's series count and median value."""
    value_cols = {
        GAS_LOAD: "avg_price",
        GOLD_LOAD: "avg_price",
        VOLATILITY_LOAD: "total_vix_close",
    }
    tables = {
        load.feed.name: (build_derived_table(spark, data_dir, load), col)
        for load, col in value_cols.items()
    }
    return build_monthly_panel(tables)


def listing_category_summary(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Count companies and sum their market caps by current market cap category and recent-IPO flag."""
    raw_df = LISTINGS.read(spark, data_dir).select(
        "symbol", "market_capitalization", "ipo_year", *ARRIVAL_ORDER
    )
    latest_df = listings.typed_listings(listings.get_latest_listings(raw_df))
    return listings.summarise_categories(
        listings.enrich_listings(latest_df, as_of_year)
    )


def listing_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return each company's market cap category history as validity intervals (SCD Type 2)."""
    return loads.save_category_history(
        Warehouse.scratch(spark), LISTINGS.read(spark, data_dir)
    )
