"""Deterministic sampling and row indexing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewatch.functions.names import column
from quotewatch.operators.skew import measure_and_join_lookup
from quotewatch.session import checkpoint, checkpoint_measured

# The default training sample size and sampling seed.
SAMPLE_SIZE = 1000
SEED = 42

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
ROW_OFFSET_BITS = 33


def sampling_hash(key: Sequence[str], seed: int = SEED) -> Column:
    """Return a seeded 64-bit hash of a row's key, independent of row order and partitioning."""
    return F.xxhash64(F.lit(seed), *map(column, key))


def hash_to_fraction(row_hash: Column) -> Column:
    """Map a 64-bit hash uniformly onto the range from 0 to 1, preserving order."""
    return row_hash / 2.0**64 + 0.5


def sample_rows(
    df: DataFrame, key: Sequence[str], size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Uniformly sample up to ``size`` distinct rows. Rows with the same ``key`` are assumed to be duplicates.

    The rows with the smallest hashes are selected, so removing other rows does not change the sample.
    Only candidates within a hash threshold are shuffled; the threshold is raised if deduplication leaves too few.
    """
    row_hash = sampling_hash(key, seed)
    threshold = 4 * size / max(df.count(), 1)
    while True:
        candidates_df, metrics = checkpoint_measured(
            df.filter(hash_to_fraction(row_hash) <= threshold).distinct()
        )
        if metrics["rows"] >= size or threshold >= 1:
            return candidates_df.orderBy(row_hash, *map(column, key)).limit(size)
        threshold *= 16


def add_row_index(
    df: DataFrame, index_col: str = "row_no", order_by: Sequence[str] = ()
) -> DataFrame:
    """Add a contiguous, zero-based row index that is stable across task retries.

    With ``order_by``, the sort keys get the same indexes in any file layout, and large groups of ties are
    spread across tasks. Without it, rows are not repartitioned.
    """
    monotonic_id = F.monotonically_increasing_id().alias("place")
    with_id_df = checkpoint(df.select(F.struct("*").alias("row"), monotonic_id))
    if order_by:
        sort_cols = [*(F.col("row")[field] for field in order_by), F.col("place")]
        with_id_df = checkpoint(
            with_id_df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .select("row", monotonic_id)
        )
    with_id_df = with_id_df.withColumn("part", F.shiftright("place", ROW_OFFSET_BITS))
    # This window runs over one count row per partition, not the full dataset.
    window = Window.partitionBy(F.isnull("count")).orderBy("part")
    partition_offset = F.sum("count").over(window) - F.col("count")
    offsets_df = (
        with_id_df.groupBy("part")
        .count()
        .select("part", partition_offset.alias("start"))
    )
    row_index = F.col("start") + F.col("place").bitwiseAND(2**ROW_OFFSET_BITS - 1)
    return measure_and_join_lookup(with_id_df, offsets_df, ["part"]).select(
        row_index.alias(index_col), "row.*"
    )
