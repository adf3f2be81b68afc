"""Join helpers that check table size before broadcasting and handle key skew by salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from quotewatch.session import checkpoint_measured, repartition_by_row_count

# A table is broadcast only if it is within both of these limits.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20

# Keys with more rows than this are salted, so that no join task gets many more rows than this for one key.
HOT_KEY_ROWS = 1_000_000

FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def fits_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether ``df``, with at most ``n_rows`` rows, can be broadcast. Variable-width data is sized by a scan."""
    if n_rows > BROADCAST_ROWS:
        return False
    if (row_width := _fixed_width(df.schema)) is not None:
        return n_rows * row_width <= BROADCAST_BYTES
    n_bytes = df.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0]
    return (n_bytes or 0) <= BROADCAST_BYTES


def with_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df``, with at most ``n_rows`` rows, is small enough, and a sort-merge hint if not."""
    return F.broadcast(df) if fits_broadcast(df, n_rows) else df.hint("merge")


def join_one_to_one(
    rows: DataFrame, values: DataFrame, key: str, n_rows: int
) -> DataFrame:
    """Join tables of at most ``n_rows`` unique keys by broadcasting ``values`` or sort-merging bounded partitions."""
    if fits_broadcast(values, n_rows):
        return rows.join(F.broadcast(values), key)
    return repartition_by_row_count(rows, n_rows, key).join(
        repartition_by_row_count(values, n_rows, key).hint("merge"), key
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    n_lookup_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``lookup_df`` using a broadcast or salted sort-merge join.

    Args:
        rows: The large side of the join. It is scanned twice if ``lookup_df`` cannot be broadcast.
        lookup_df: A lookup table with one row per key.
        on: The join key columns.
        n_lookup_rows: The number of rows in ``lookup_df``, or an upper bound.
        how: The join type, ``inner`` or ``left``.
    """
    if fits_broadcast(lookup_df, n_lookup_rows):
        return rows.join(F.broadcast(lookup_df), list(on), how)
    rows, lookup_df = salt_hot_keys(
        rows, lookup_df, on, HOT_KEY_ROWS, dealt_by=F.spark_partition_id()
    )
    return rows.join(lookup_df.hint("merge"), [*on, "salt"], how).drop("salt")


def measure_and_join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Checkpoint and count a lookup table of unknown size, then join it with ``join_lookup``."""
    lookup_df, metrics = checkpoint_measured(lookup_df)
    return join_lookup(rows, lookup_df, on, metrics["rows"], how)


def add_summary_literals(rows: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add the values of the single-row ``summary_df`` as literal columns, or nulls if it is empty."""
    summary_row = summary_df.first() or dict.fromkeys(summary_df.columns)
    return rows.withColumns(
        {
            field.name: F.lit(summary_row[field.name]).cast(field.dataType)
            for field in summary_df.schema
        }
    )


def salt_hot_keys(
    rows: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    most_rows: int,
    dealt_by: Column,
) -> tuple[DataFrame, DataFrame]:
    """Salt each key's ``rows`` into buckets of about ``most_rows`` rows, replicating ``other_df`` for each ``salt``.

    Keys with fewer rows get salt 0 on both sides. Hot keys are identified by their hash, which is fixed-width
    and null-safe. The salt is derived from ``dealt_by``, which must be stable across task retries.
    """
    key_hash = F.xxhash64(*on).alias("key_hash")
    salt_counts_df = rows.groupBy(key_hash).agg(
        F.ceil(F.count("*") / most_rows).alias("salts")
    )
    hot_keys_df, metrics = checkpoint_measured(salt_counts_df.filter("salts > 1"))
    if not metrics["rows"]:
        return rows.withColumn("salt", F.lit(0)), other_df.withColumn("salt", F.lit(0))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.select("*", key_hash).join(
            with_join_hint(hot_keys_df, metrics["rows"]), "key_hash", "left"
        )
        return joined_df.withColumn("salt", salt).drop("key_hash", "salts")

    n_salts = F.coalesce("salts", F.lit(1))
    hashed_salt = F.pmod(F.xxhash64(dealt_by), n_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return add_salt(rows, hashed_salt), add_salt(other_df, exploded_salts)


def _fixed_width(kind: DataType) -> int | None:
    """Return the maximum in-row size in bytes of a value of this type, or None if the type is variable-width."""
    if isinstance(kind, StructType):
        widths = [_fixed_width(field.dataType) for field in kind]
        return None if None in widths else 16 + sum(widths)
    if isinstance(kind, DecimalType):
        return 24
    return 8 if isinstance(kind, FIXED_WIDTH_TYPES) else None
