"""Aggregates multiple feeds into wide tables with one row per month."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewatch.functions.parsing import is_finite
from quotewatch.functions.periods import first_of_month
from quotewatch.operators.quantiles import exact_quantile
from quotewatch.session import checkpoint


def build_monthly_panel(feeds: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return each feed's monthly count of series with a finite value, and the exact median of those values.

    ``feeds`` maps each feed name to its monthly DataFrame and the name of its value column.
    """
    finite_values = checkpoint(_union_feeds(feeds).filter(is_finite(F.col("value"))))
    aggregations = []
    for feed in feeds:
        aggregations.append(
            F.coalesce(F.max(_value_for_feed(feed, "n_values")), F.lit(0)).alias(
                f"{feed}_series"
            )
        )
        aggregations.append(
            F.max(_value_for_feed(feed, "value")).alias(f"{feed}_median")
        )
    return (
        exact_quantile(finite_values, "value", 0.5, ["feed", "month"])
        .groupBy("month")
        .agg(*aggregations)
    )


def build_anomaly_calendar(
    scored_feeds: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Return monthly counts of scored and flagged series per feed, and the flagged share across all feeds."""
    aggregations = []
    for feed in scored_feeds:
        aggregations.append(
            F.count(_value_for_feed(feed, "value")).alias(f"{feed}_scored")
        )
        aggregations.append(
            F.count_if(_value_for_feed(feed, "value") == 1).alias(f"{feed}_flagged")
        )
    labels = _union_feeds(
        {feed: (df, label_column) for feed, df in scored_feeds.items()}
    )
    return labels.groupBy("month").agg(
        *aggregations, F.avg("value").alias("flagged_share")
    )


def _union_feeds(feeds: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Union the feeds as ``feed``, ``month`` and ``value``, dropping rows with a null month.

    Each input may store its month as a date or as separate ``year`` and ``month`` columns.
    """
    feed_dfs = []
    for feed, (df, value_column) in feeds.items():
        month = (
            first_of_month(F.col("year"), F.col("month"))
            if "year" in df.columns
            else F.col("month")
        )
        feed_dfs.append(
            df.select(
                F.lit(feed).alias("feed"),
                month.alias("month"),
                F.col(value_column).alias("value"),
            )
        )
    return reduce(DataFrame.union, feed_dfs).filter(F.isnotnull("month"))


def _value_for_feed(feed: str, column_name: str) -> Column:
    return F.when(F.col("feed") == feed, F.col(column_name))
