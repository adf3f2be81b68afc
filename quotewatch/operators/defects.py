"""Data quality checks for feed errors that parse as valid numbers and could be mistaken for market events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewatch.functions.periods import period_start
from quotewatch.operators.features import filter_finite_rows
from quotewatch.operators.ordering import ARRIVAL_ORDER, latest_per_key
from quotewatch.operators.prices import filter_valid_prices
from quotewatch.operators.quantiles import exact_quantile
from quotewatch.operators.skew import measure_and_join_lookup
from quotewatch.operators.volatility import BAR_FEATURES
from quotewatch.session import checkpoint, repartition_by_row_count

MIN_STALE_RUN_DAYS = 5

# Minimum number of quotes for a reliable monthly median.
MIN_QUOTES = 5

# Maximum log10 distance between a price and an exact decimal shift of the median; 0.15 is a factor of about 1.4.
DECIMAL_SHIFT_TOLERANCE = 0.15


def find_stale_price_runs(
    prices: DataFrame, source_keys: Sequence[str], min_days: int = MIN_STALE_RUN_DAYS
) -> DataFrame:
    """Return runs of at least ``min_days`` quoted days during which a source's price did not change.

    Quotes are deduplicated to the latest finite price per source and day, so window size is bounded by the
    number of days, regardless of how many records a source sends. Deduplication runs within each input
    partition first, so that a heavily skewed day never sends all of its records to a single task.
    """
    quotes = filter_valid_prices(
        prices.select(*source_keys, "quote_date", "price", *ARRIVAL_ORDER)
    )
    day_keys = [*source_keys, "quote_date"]
    n_rows = prices.count()
    quotes = repartition_by_row_count(
        quotes.withColumn("split", F.spark_partition_id()), n_rows, *day_keys, "split"
    )
    candidates = latest_per_key(quotes, [*day_keys, "split"], ARRIVAL_ORDER).drop(
        "split"
    )
    date_window = Window.partitionBy(*source_keys).orderBy("quote_date")
    return (
        latest_per_key(
            repartition_by_row_count(candidates, n_rows, *source_keys),
            day_keys,
            ARRIVAL_ORDER,
        )
        .withColumn("moved", F.col("price") != F.lag("price").over(date_window))
        .withColumn(
            "run",
            F.count_if("moved").over(
                date_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*source_keys, "run", "price")
        .agg(
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
            F.count("*").alias("n_days"),
        )
        .filter(F.col("n_days") >= min_days)
        .select(*source_keys, "first_date", "last_date", "price", "n_days")
    )


def find_decimal_shifts(prices: DataFrame, series_key: str) -> DataFrame:
    """Return records whose price differs from their series' monthly median by roughly a power of ten.

    Only positive prices are compared. ``places`` is the number of places the decimal point shifted to the right.
    """
    quotes = filter_valid_prices(
        prices.select("record_id", series_key, "quote_date", "price")
    ).distinct()
    quotes = (
        checkpoint(quotes)
        .filter("price > 0")
        .withColumn("month", period_start(F.col("quote_date"), "month"))
    )
    medians = exact_quantile(quotes, "price", 0.5, [series_key, "month"]).filter(
        F.col("n_values") >= MIN_QUOTES
    )
    medians = medians.select(series_key, "month", F.col("price").alias("median_price"))
    log_ratio = F.log10("price") - F.log10("median_price")
    return (
        measure_and_join_lookup(quotes, medians, [series_key, "month"])
        .withColumn("places", F.rint(log_ratio).cast("int"))
        .filter(
            (F.col("places") != 0)
            & (F.abs(log_ratio - F.col("places")) <= DECIMAL_SHIFT_TOLERANCE)
        )
        .select(
            "record_id", series_key, "quote_date", "price", "median_price", "places"
        )
    )


def count_invalid_bars(bars: DataFrame) -> DataFrame:
    """For each index, count the typed bars with finite OHLC values and how many of them fail validity checks."""
    low = F.least("vix_low", "vix_high")
    high = F.greatest("vix_low", "vix_high")
    is_swapped = F.col("vix_high") < F.col("vix_low")
    is_out_of_range = ~(
        F.col("vix_open").between(low, high) & F.col("vix_close").between(low, high)
    )
    is_non_positive = F.least(*BAR_FEATURES) <= 0
    return (
        filter_finite_rows(bars, BAR_FEATURES)
        .groupBy("index_id")
        .agg(
            F.count("*").alias("n_bars"),
            F.count_if(is_swapped).alias("n_swapped"),
            F.count_if(is_out_of_range).alias("n_outside_range"),
            F.count_if(is_non_positive).alias("n_not_positive"),
            F.count_if(is_swapped | is_out_of_range | is_non_positive).alias(
                "n_impossible"
            ),
        )
    )
