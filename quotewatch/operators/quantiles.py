"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's values in one task. Here, mergeable sketches first narrow a
large group to a bracket guaranteed to contain the target rank. Only the few values strictly inside
the bracket are collected and sorted; the rest are only counted, so ties add no cost.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewatch.operators.skew import join_lookup, add_summary_literals
from quotewatch.session import checkpoint_measured

# The maximum number of values per group to collect in one task.
SORTED_VALUES = 100_000

# Each pass splits a bracket into this many equal-frequency buckets and keeps at most five of them.
N_BUCKETS = 1000
NARROWING_FACTOR = N_BUCKETS // 6

# The sketch's relative rank error is at most 1/SKETCH_ACCURACY, a quarter of a bucket.
SKETCH_ACCURACY = 4 * N_BUCKETS

UNBOUNDED_BRACKET = {"low": "double('-Infinity')", "high": "double('Infinity')"}
VALUE_IN_BRACKET_EXPR = "if(value > low and value < high, value, null)"
COUNT_EXPRS = ("count(1) as n_values", "count_if(value <= low) as n_below")


def exact_quantile(
    rows: DataFrame,
    value: str,
    quantile: float,
    by: Sequence[str] = (),
    largest: int | None = None,
) -> DataFrame:
    """Return each group's ``n_values`` and linearly interpolated quantile, in the column named by ``value``."""
    return order_statistic(rows, value, lambda n: quantile * (n - 1), by, largest)


def order_statistic(
    rows: DataFrame,
    value: str,
    position: Callable[[Column], Column],
    by: Sequence[str] = (),
    largest: int | None = None,
) -> DataFrame:
    """Return each group's ``n_values`` and the value at a given position in ascending order.

    Args:
        rows: The input DataFrame. It is scanned several times, so it should be checkpointed.
        value: The name of a column of finite numbers.
        position: Maps a group's size to the zero-based target position, and may reference ``by``.
            A fractional position is interpolated.
        by: The grouping columns, which must not be null.
        largest: An upper bound on the group size. If omitted, it is computed in an extra pass.
    """
    values_df = rows.select(*by, F.col(value).cast("double").alias("value"))
    default_bounds = {name: F.expr(bound) for name, bound in UNBOUNDED_BRACKET.items()}
    bracketed_df = values_df.withColumns(default_bounds)
    if largest is None or (by and largest > SORTED_VALUES):
        large_groups_df = (
            values_df.groupBy(*by).count().filter(F.col("count") > SORTED_VALUES)
        )
        large_groups_df, metrics = checkpoint_measured(
            large_groups_df, largest=F.max("count")
        )
        if (largest := metrics["largest"] or 0) and by:
            bracketed_df = join_lookup(
                values_df,
                large_groups_df.drop("count").withColumns(default_bounds),
                by,
                metrics["rows"],
                "left",
            )
    # Only large groups have a bracket, so no sketch is built for the others.
    while largest > SORTED_VALUES:
        bounds_df, metrics = checkpoint_measured(
            _narrow_brackets(bracketed_df.filter("low is not null"), position, by)
        )
        bracketed_df = (
            join_lookup(values_df, bounds_df, by, metrics["rows"], "left")
            if by
            else add_summary_literals(values_df, bounds_df)
        )
        largest //= NARROWING_FACTOR
    bracketed_df = bracketed_df.withColumns(
        {name: F.coalesce(name, bound) for name, bound in default_bounds.items()}
    )

    def get_value_at_rank(rank: Column) -> Column:
        index = rank - F.col("n_below")
        return F.when(index < 0, F.col("low")).otherwise(
            F.coalesce(F.get("inside", index.try_cast("int")), "high")
        )

    sorted_values = F.expr(
        f"sort_array(collect_list({VALUE_IN_BRACKET_EXPR})) as inside"
    )
    aggregated_df = bracketed_df.groupBy(*by, "low", "high").agg(
        *map(F.expr, COUNT_EXPRS), sorted_values
    )
    target_rank = position(F.col("n_values"))
    lower = get_value_at_rank(F.floor(target_rank))
    upper = get_value_at_rank(F.ceil(target_rank))
    return aggregated_df.select(
        *by,
        "n_values",
        (lower + (target_rank - F.floor(target_rank)) * (upper - lower)).alias(value),
    )


def _narrow_brackets(
    bracketed_df: DataFrame, position: Callable[[Column], Column], by: Sequence[str]
) -> DataFrame:
    """Return tighter ``low`` and ``high`` bounds around each large group's target values."""
    quantiles = ",".join(str(bucket / N_BUCKETS) for bucket in range(N_BUCKETS + 1))
    sketches_df = bracketed_df.groupBy(*by, "low", "high").agg(
        *map(F.expr, COUNT_EXPRS),
        F.expr(f"greatest(count({VALUE_IN_BRACKET_EXPR}), 1) as n_inside"),
        F.expr(
            f"percentile_approx({VALUE_IN_BRACKET_EXPR}, split('{quantiles}', ',')::array<double>, {SKETCH_ACCURACY}) as cuts"
        ),
    )
    # Pad each side by two ranks and one bucket to allow for interpolation and sketch error.
    rank = position(F.col("n_values")) - F.col("n_below")
    buckets_per_rank = N_BUCKETS / F.col("n_inside")
    low_index = F.least(F.floor((rank - 2) * buckets_per_rank) - 1, F.lit(N_BUCKETS))
    high_index = F.greatest(F.ceil((rank + 2) * buckets_per_rank) + 1, F.lit(0))
    return sketches_df.select(
        *by,
        F.coalesce(F.get("cuts", low_index.try_cast("int")), "low").alias("low"),
        F.coalesce(F.get("cuts", high_index.try_cast("int")), "high").alias("high"),
    )
