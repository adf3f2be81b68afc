"""DataFrame, Arrow UDF and model broadcast helpers shared by the corpus operators."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotewatch.functions.names import column
from quotewatch.operators.sampling import sample_rows
from quotewatch.operators.skew import with_join_hint
from quotewatch.session import checkpoint, checkpoint_measured

# Approximate bytes of text a task processes at a time. Bounds array sizes so they fit in the CPU cache.
CHUNK_BYTES = 1 << 20

# Spark's default batches of text are many times larger, and each task holds several copies off-heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def chunk_slices(values: pa.Array, target_size: int = CHUNK_BYTES) -> list[slice]:
    """Chunk strings or lists into consecutive slices of about ``target_size`` bytes or elements, never splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    )
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(values)]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Mapping],
    schema: str,
    *inputs: Column,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, which ``func`` returns keyed by name for each chunk of ``inputs``.

    Only the input columns are serialised to Python, as Arrow arrays. The first input determines the chunk
    boundaries. Sets the session's Arrow batch byte limit if none is configured.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for chunk in chunk_slices(arrays[0], chunk_size):
                outputs = func(*[array[chunk] for array in arrays])
                yield pa.StructArray.from_arrays(
                    [outputs[name] for name in names], names
                )

    udf_column = F.arrow_udf(process_batches, return_type)(*inputs)
    rename_map = {unused_column_name(df, name): name for name in names}
    # Use a generator instead of a projection so that a downstream filter on the results does not re-evaluate the UDF.
    return (
        df.select("*", F.inline(F.array(udf_column)).alias(*rename_map))
        .drop(*names)
        .withColumnsRenamed(rename_map)
    )


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names, name = {name.lower() for name in df.columns}, f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def content_key(*values: Column) -> Column:
    """Return a 16-byte hash of the given columns, which may be of any type that can be cast to string."""
    parts = [F.coalesce(value.cast("string"), F.lit("")) for value in values]
    return F.unhex(F.substring(F.sha2(F.concat_ws("\0", *parts), 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however many times ``body`` references it in nested lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, id_column: str, text_column: str
) -> DataFrame:
    """Return ``id``, ``text`` and the other columns of ``labels`` for at most ``max_rows`` labelled documents.

    Ids are sampled by hash, so the result is independent of row order. Rows are deduplicated by id, taking
    the maximum of each label column and of the text.
    """
    label_aggs = [
        F.max(column(name)).alias(name) for name in labels.columns if name != id_column
    ]
    deduplicated_df = labels.groupBy(column(id_column).alias("id")).agg(*label_aggs)
    matched_df = deduplicated_df.join(
        docs.select(column(id_column).alias("id")), "id", "left_semi"
    )
    sample_df, metrics = checkpoint_measured(
        sample_rows(checkpoint(matched_df), ["id"], max_rows)
    )
    texts_df = docs.select(
        column(id_column).alias("id"),
        F.make_valid_utf8(text_or_empty(text_column)).alias("text"),
    )
    return (
        texts_df.join(with_join_hint(sample_df, metrics["rows"]), "id")
        .groupBy("id")
        .agg(F.max("text").alias("text"), *label_aggs)
    )


class _PickleByValue:
    """Wrapper that serialises an object with its class definition and unpickles as the original object."""

    def __init__(self, value: Any):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shuffle_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join a lookup table that grows with the corpus and therefore must not be broadcast.

    If both sides are checkpointed, adaptive query execution splits a skewed join key in ``df`` across tasks.
    """
    return df.join(lookup_df.hint("merge"), on, how)
