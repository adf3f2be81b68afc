"""Daily bars of volatility indexes: cleaning, aggregation by period, and gap detection and filling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewatch.functions.evaluation import filter_without_pushdown
from quotewatch.functions.parsing import is_finite, read_date, read_number
from quotewatch.functions.periods import is_weekday, period_start, weekdays_between
from quotewatch.operators.ordering import ARRIVAL_ORDER, latest_per_key

BAR_FEATURES = ("vix_open", "vix_high", "vix_low", "vix_close")


def clean_bars(delivered: DataFrame) -> DataFrame:
    """Cast ``date`` and ``vix_close``, add the month start as ``month`` and drop ``vix_open``."""
    parsed_cols = {
        "date": read_date(F.col("date")),
        "vix_close": read_number(F.col("vix_close")),
    }
    bars = (
        delivered.withColumnRenamed("quote_date", "date")
        .withColumns(parsed_cols)
        .drop("vix_open")
    )
    return bars.withColumn("month", period_start(F.col("date"), "month"))


def cast_bars(delivered: DataFrame) -> DataFrame:
    """Cast ``quote_date`` and the OHLC columns, for detectors that score individual days."""
    ohlc_cols = {name: read_number(F.col(name)) for name in BAR_FEATURES}
    return delivered.withColumns(
        {"quote_date": read_date(F.col("quote_date")), **ohlc_cols}
    )


def monthly_totals(bars: DataFrame) -> DataFrame:
    """Sum each index's closes per month; undated bars are grouped under a null month."""
    return bars.groupBy("index_id", "month").agg(
        F.sum("vix_close").alias("total_vix_close")
    )


def compute_weekly_totals(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count and sum each index's closes per week (Monday to Sunday), with any extra aggregates."""
    return bars.groupBy(
        "index_id", period_start(F.col("date"), "week").alias("week_start")
    ).agg(
        F.count("vix_close").alias("n_closes"),
        F.sum("vix_close").alias("total_vix_close"),
        *extra_aggs
    )


def has_valid_close() -> Column:
    """Return whether a cleaned bar has a date and a finite close; never null."""
    return F.isnotnull("date") & is_finite(F.col("vix_close")).eqNullSafe(True)


def forward_fill_closes(bars: DataFrame) -> DataFrame:
    """Return one close for every weekday between an index's first and last valid close.

    Bars are deduplicated to the latest arrival per day. Missing days are forward-filled and flagged ``is_filled``.
    """
    day_key = ["index_id", "date"]
    window = Window.partitionBy("index_id").orderBy("date")
    valid_df = filter_without_pushdown(
        bars, has_valid_close() & is_weekday(F.col("date"))
    )
    closes_df = latest_per_key(
        valid_df.select(*day_key, "vix_close", *ARRIVAL_ORDER), day_key, ARRIVAL_ORDER
    )
    ranges_df = closes_df.withColumn(
        "until", F.coalesce(F.date_sub(F.lead("date").over(window), 1), "date")
    )
    daily_df = ranges_df.select(
        "index_id",
        "vix_close",
        F.posexplode(F.sequence("date", "until")).alias("age", "date"),
    )
    month = period_start(F.col("date"), "month").alias("month")
    is_filled = (F.col("age") > 0).alias("is_filled")
    return daily_df.filter(is_weekday(F.col("date"))).select(
        *day_key, month, "vix_close", is_filled
    )


def compute_month_coverage(bars: DataFrame) -> DataFrame:
    """Count duplicate rows and missing weekdays in every month between an index's first and last valid bar.

    Each month's dates are encoded as a bitmask, so a single partial aggregation replaces the
    distinct counts, and the subsequent windows process only one row per month.
    """
    day_bit = F.expr("shiftleft(1L, day(date))")
    monthly_df = (
        filter_without_pushdown(bars, has_valid_close())
        .groupBy("index_id", "month")
        .agg(
            F.count("*").alias("n_rows"),
            F.bit_count(F.bit_or(day_bit)).alias("n_days"),
            F.bit_count(
                F.bit_or(F.when(is_weekday(F.col("date")), day_bit).otherwise(0))
            ).alias("n_weekdays"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    window = Window.partitionBy("index_id")
    monthly_df = monthly_df.withColumns(
        {
            "first_date": F.min("first_date").over(window),
            "last_date": F.max("last_date").over(window),
            "gap_end": F.coalesce(
                F.add_months(F.lead("month").over(window.orderBy("month")), -1), "month"
            ),
        }
    )
    calendar_df = monthly_df.withColumn(
        "covered", F.explode(F.sequence("month", "gap_end", F.expr("interval 1 month")))
    )
    has_rows = F.col("covered") == F.col("month")
    n_rows, n_days, n_weekdays = (
        F.when(has_rows, F.col(name)).otherwise(0)
        for name in ("n_rows", "n_days", "n_weekdays")
    )
    n_expected = weekdays_between(
        F.greatest("covered", "first_date"), F.least(F.last_day("covered"), "last_date")
    )
    return calendar_df.select(
        "index_id",
        F.col("covered").alias("month"),
        n_rows.alias("n_rows"),
        n_days.alias("n_days"),
        (n_rows - n_days).alias("n_extra_rows"),
        (n_expected - n_weekdays).cast("int").alias("n_missing_days"),
    )
