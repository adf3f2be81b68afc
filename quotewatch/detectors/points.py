"""Conversion of a table's valid rows to the input format shared by all detectors."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quotewatch.detectors.settings import Settings
from quotewatch.functions.names import quoted
from quotewatch.operators.features import filter_finite_rows
from quotewatch.operators.sampling import sampling_hash, hash_to_fraction
from quotewatch.operators.skew import join_lookup
from quotewatch.session import checkpoint, checkpoint_measured, estimate_task_count

# Up to this magnitude, squared distances and their sums do not overflow.
MAX_FEATURE_MAGNITUDE = 1e100

# Minimum number of valid rows required to fit a model for a series.
MIN_ROWS = 2

# Above this many rows per partition, scoring takes longer than repartitioning to use idle cores.
REPARTITION_ROWS = 50_000


def feature_rows(
    table: DataFrame, key: Sequence[str], features: Sequence[str], settings: Settings
) -> DataFrame:
    """Return rows with finite features as ``source`` (all input columns), ``draw`` (a sampling hash) and ``features``.

    A feature exceeding ``MAX_FEATURE_MAGNITUDE`` fails the job that reads it, unless ``settings.clamp`` is set.
    """
    return filter_finite_rows(table, features).select(
        *feature_columns(key, features, settings)
    )


def feature_columns(
    key: Sequence[str], features: Sequence[str], settings: Settings
) -> list[Column]:
    """Return the column expressions that ``feature_rows`` selects from the source table."""

    def bound_sql(value: str) -> str:
        error_expr = f"raise_error('A feature exceeds {MAX_FEATURE_MAGNITUDE}; rescale it, or set clamp.')"
        overflow_expr = (
            f"signum({value}) * {MAX_FEATURE_MAGNITUDE}"
            if settings.clamp
            else error_expr
        )
        return f"if(abs({value}) > {MAX_FEATURE_MAGNITUDE}, {overflow_expr}, {value})"

    return [
        F.struct("*").alias("source"),
        sampling_hash(key, settings.seed).alias("draw"),
        F.expr(
            f"array({', '.join(bound_sql(f'double({quoted(name)})') for name in features)})"
        ).alias("features"),
    ]


def refuse_repeated_keys(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise ``ValueError`` if the ``feature_rows`` output contains duplicate ``key`` values."""
    key_counts = rows.groupBy(*[F.col("source")[name] for name in key]).agg(
        F.count("*").alias("n_rows")
    )
    if example := key_counts.filter("n_rows > 1").first():
        raise ValueError(
            f"The key {list(key)} does not identify the rows: {example[-1]} of them have {example[:-1]}."
        )


def series_key(by: Sequence[str]) -> Column:
    """Return the series grouping key for ``feature_rows``, as a struct so that comparisons are null-safe."""
    return F.struct(*[F.col("source")[name].alias(name) for name in by]).alias(
        "series_key"
    )


def key_as_row_id(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return the key of ``feature_rows`` as a ``row_id`` expression if it is a single integer column, else None."""
    if len(key) == 1 and isinstance(
        rows.schema["source"].dataType[key[0]].dataType, IntegralType
    ):
        return F.coalesce(F.col("source")[key[0]].cast("bigint"), F.lit(-(2**63)))
    return None


def with_row_ids(rows: DataFrame, key: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """Checkpoint and count ``feature_rows``, adding a unique ``row_id`` that follows ``key`` order, nulls first."""
    if (row_id := key_as_row_id(rows, key)) is None:
        key_cols = [F.col("source")[name] for name in key]
        row_id = F.monotonically_increasing_id()
        rows = (
            rows.repartitionByRange(*key_cols).sortWithinPartitions(*key_cols)
            if key
            else rows
        )
    rows = rows.withColumns({"row_id": row_id, "partition": F.spark_partition_id()})
    rows, metrics = checkpoint_measured(
        rows, partitions=F.approx_count_distinct("partition")
    )
    if key:
        refuse_repeated_keys(rows, key)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        metrics["rows"] > REPARTITION_ROWS * metrics["partitions"]
        and 2 * metrics["partitions"] < n_cores
    ):
        rows = checkpoint(rows.repartition(n_cores, "row_id"))
    return rows.drop("partition"), metrics["rows"]


@dataclass(frozen=True)
class Points:
    """Checkpointed training rows, with the counts used to partition the work.

    Attributes:
        frame: ``feature_rows`` with ``row_id``, the series ID (``series``) and its row count (``series_rows``).
        series: Lookup table from ``series`` to ``series_key``; None if the table is ungrouped.
        n_rows: The number of rows.
        n_series: The number of series.
        largest: The length of the longest series.
        smallest: A lower bound on the series length.
    """

    frame: DataFrame
    series: DataFrame | None
    n_rows: int
    n_series: int
    largest: int
    smallest: int = MIN_ROWS

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str], by: Sequence[str] = ()) -> Self:
        """Assign row and series IDs to ``feature_rows``, dropping series with fewer than ``MIN_ROWS`` rows."""
        rows, n_rows = with_row_ids(rows, key)
        if not by:
            df = rows.selectExpr("*", "0L as series", f"{n_rows}L as series_rows")
            return (
                cls(df, None, n_rows, 1, n_rows)
                if n_rows >= MIN_ROWS
                else cls(df.limit(0), None, 0, 0, 0)
            )
        rows = rows.select("*", series_key(by))
        lengths = rows.groupBy("series_key").agg(
            F.min("row_id").alias("series"), F.count("*").alias("series_rows")
        )
        length = F.col("series_rows")
        lengths, metrics = checkpoint_measured(
            lengths.filter(length >= MIN_ROWS),
            total=F.sum(length),
            largest=F.max(length),
            smallest=F.min(length),
        )
        df = checkpoint(
            join_lookup(rows, lengths, ["series_key"], metrics["rows"]).drop(
                "series_key"
            )
        )
        counts = [
            metrics[name] or 0 for name in ("total", "rows", "largest", "smallest")
        ]
        return cls(df, lengths.drop("series_rows"), *counts)

    def by_length(self, most_rows: int) -> tuple[Self, Self]:
        """Split into series with at most ``most_rows`` rows and longer ones. An ungrouped table counts as long."""
        empty = replace(
            self, frame=self.frame.limit(0), n_rows=0, n_series=0, largest=0
        )
        if self.series is None or self.smallest > most_rows:
            return empty, self
        if self.largest <= most_rows:
            return self, empty
        short_df, long_df = (
            self.frame.filter(f"series_rows {op} {most_rows}") for op in ("<=", ">")
        )
        n_rows, n_series = long_df.agg(
            F.count("*"), F.count_if(F.col("row_id") == F.col("series"))
        ).first()
        counts = {
            "n_rows": self.n_rows - n_rows,
            "n_series": self.n_series - n_series,
            "largest": most_rows,
        }
        return replace(self, frame=short_df, **counts), replace(
            self, frame=long_df, n_rows=n_rows, n_series=n_series
        )

    @property
    def is_single(self) -> bool:
        """Whether there is exactly one series, and therefore one model per method."""
        return self.n_series == 1

    @property
    def series_tasks(self) -> int:
        """The number of tasks for a stage that does a bounded amount of work per series."""
        return max(
            1,
            min(
                self.n_series, estimate_task_count(self.frame.sparkSession, self.n_rows)
            ),
        )

    def lowest_draws(self, n_rows: int) -> DataFrame:
        """Sample each series' ``n_rows`` rows with the lowest hashes, plus a safety margin, without a shuffle."""
        oversample_size = n_rows + 8 * n_rows**0.5 + 32
        sampled_df = self.frame.filter(
            hash_to_fraction(F.col("draw")) * F.col("series_rows") <= oversample_size
        )
        return sampled_df.select("series", "series_rows", "draw", "row_id", "features")
