"""Daily price move features for gas hubs, used to detect anomalous moves rather than anomalous price levels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewatch.functions.evaluation import filter_without_pushdown
from quotewatch.functions.parsing import is_finite
from quotewatch.operators.ordering import ARRIVAL_ORDER, latest_per_key
from quotewatch.operators.prices import QUOTE_KEY
from quotewatch.operators.quantiles import exact_quantile
from quotewatch.operators.skew import measure_and_join_lookup
from quotewatch.session import checkpoint, repartition_by_row_count

HISTORY_DAYS = 20
DECIMALS = 6

HUB_DAY_KEY = ("hub_id", "quote_date")
MOVE_FEATURES = ("move", "from_recent", "from_market")


def compute_daily_prices(prices: DataFrame) -> DataFrame:
    """Return each hub's daily price: the exact median of its reporters' latest quotes, ignoring non-finite ones.

    Deduplication and the median share one shuffle by hub and day. Sorting avoids collecting a day's quotes in memory.
    """
    dated_df = filter_without_pushdown(
        prices.select(*QUOTE_KEY, "price", *ARRIVAL_ORDER), F.isnotnull("quote_date")
    )
    latest_df = latest_per_key(
        repartition_by_row_count(dated_df, prices.count(), *HUB_DAY_KEY),
        [*HUB_DAY_KEY, "reporter_id"],
        ARRIVAL_ORDER,
    )
    window = Window.partitionBy(*HUB_DAY_KEY).orderBy("price")
    price = F.col("price")
    n_quotes = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked_df = latest_df.filter(is_finite(price)).select(
        *HUB_DAY_KEY,
        price,
        F.lead(price).over(window).alias("next"),
        ((n_quotes + 1) / 2 - F.row_number().over(window)).alias("to_middle"),
    )
    median = F.when(F.col("to_middle") == 0, price).otherwise(
        price + 0.5 * (F.col("next") - price)
    )
    return ranked_df.filter(F.col("to_middle").between(0, 0.5)).select(
        *HUB_DAY_KEY, median.alias("price")
    )


def compute_price_moves(
    daily_df: DataFrame, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute move features for ``compute_daily_prices`` rows with at least ``history_days`` prior rows in their hub.

    ``move`` is the change since the previous priced day, ``from_recent`` the difference from the mean of the
    preceding ``history_days`` prices, and ``from_market`` the move minus the exact median move of all hubs that day.
    """
    window = Window.partitionBy("hub_id").orderBy("quote_date")
    price = F.col("price")
    deltas_df = daily_df.select(
        "*",
        (price - F.lag(price).over(window)).alias("move"),
        (price - F.avg(price).over(window.rowsBetween(-history_days, -1))).alias(
            "from_recent"
        ),
        F.row_number().over(window).alias("day_no"),
    )
    moves_df = checkpoint(
        deltas_df.filter(F.col("day_no") > history_days).drop("day_no")
    )
    market_df = exact_quantile(moves_df, "move", 0.5, ["quote_date"]).select(
        "quote_date", F.col("move").alias("market")
    )
    moves_df = measure_and_join_lookup(moves_df, market_df, ["quote_date"]).withColumn(
        "from_market", F.col("move") - F.col("market")
    )
    return moves_df.select(
        *HUB_DAY_KEY,
        "price",
        *[F.round(name, DECIMALS).alias(name) for name in MOVE_FEATURES],
    )
