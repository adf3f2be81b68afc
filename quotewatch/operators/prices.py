"""Price series (gas, gold): type casting and aggregation by calendar period.

Aggregates skip null prices. A NaN price makes the mean NaN and counts as the largest value.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewatch.functions.evaluation import filter_without_pushdown
from quotewatch.functions.parsing import is_finite, read_date, read_number
from quotewatch.functions.periods import GRAINS, period_start

PRICE_STAT_COLUMNS = ("avg_price", "max_price", "min_price")

# A later gas record with the same key is a correction.
QUOTE_KEY = ("hub_id", "reporter_id", "quote_date")


def typed_prices(delivered: DataFrame) -> DataFrame:
    """Cast ``quote_date`` and ``price``, keeping every row and all other columns."""
    return delivered.withColumns(
        {
            "quote_date": read_date(F.col("quote_date")),
            "price": read_number(F.col("price")),
        }
    )


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    """Keep the typed rows that have a date and a finite price."""
    return filter_without_pushdown(
        prices, F.isnotnull("quote_date") & is_finite(F.col("price"))
    )


def monthly_prices(prices: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each series' mean, max and min price per month; undated rows are grouped under a null year and month."""
    return prices.groupBy(*by, *year_and_month()).agg(
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
    )


def compute_monthly_price_totals(prices: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like ``monthly_prices``, plus the counts and sum that ``roll_up_totals`` needs to merge partial aggregates."""
    return _aggregate_price_totals(prices, [*by, *year_and_month()])


def roll_up_totals(
    totals_df: DataFrame, by: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Roll up price totals to a coarser grouping, weighting every underlying price equally."""
    rolled_up_df = totals_df.groupBy(*by).agg(
        *[F.sum(name).alias(name) for name in ("n_rows", "n_prices", "price_sum")],
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        *extra_aggs,
    )
    return rolled_up_df.withColumn("avg_price", F.try_divide("price_sum", "n_prices"))


def aggregate_prices_by_grain(
    prices: DataFrame, series_col: str, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Aggregate each series' finite prices at several calendar grains in a single scan.

    Prices are pre-aggregated over date ranges that share both week and month, since every grain can be
    rolled up from those ranges.
    """
    range_start = F.greatest(
        *[period_start(F.col("quote_date"), grain) for grain in ("week", "month")]
    ).alias("stretch")
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(F.col("stretch"), grain).alias("period_start"),
        )
        for grain in dict.fromkeys(grains)
    ]
    totals_df = _aggregate_price_totals(
        filter_valid_prices(prices), [series_col, range_start]
    ).select("*", F.inline(F.array(*periods)))
    group_cols = ["grain", series_col, "period_start"]
    return roll_up_totals(totals_df, group_cols).select(
        *group_cols, "n_prices", *PRICE_STAT_COLUMNS
    )


def filter_date_range(prices: DataFrame, start: date, end: date) -> DataFrame:
    """Keep the rows from ``start`` to ``end`` inclusive, also filtering on ``year`` for partition pruning."""
    return prices.filter(
        F.col("year").between(start.year, end.year)
        & F.col("quote_date").between(start, end)
    )


def aggregate_monthly_across_series(prices: DataFrame, series_col: str) -> DataFrame:
    """Return monthly statistics of finite prices across all series, with the series count ``n_series``."""
    per_series_df = compute_monthly_price_totals(
        filter_valid_prices(prices), [series_col]
    )
    monthly_df = roll_up_totals(
        per_series_df, ["year", "month"], F.count("*").alias("n_series")
    )
    return monthly_df.select(
        "year", "month", "n_series", "n_prices", *PRICE_STAT_COLUMNS
    )


def year_and_month() -> list[Column]:
    """Return the ``year`` and ``month`` of ``quote_date``, the keys of the monthly tables."""
    return [F.year("quote_date").alias("year"), F.month("quote_date").alias("month")]


def _aggregate_price_totals(prices: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    return prices.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count("price").alias("n_prices"),
        F.sum("price").alias("price_sum"),
        F.max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        F.try_divide(F.sum("price"), F.count("price")).alias("avg_price"),
    )
