"""Apply NumPy code to groups of rows via Arrow. Spark partitions and shuffles; a task only holds a bounded group."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotewatch.operators.skew import salt_hot_keys
from quotewatch.session import estimate_task_count

# Upper and lower bounds on the target slice size: the rows of one key passed to a cogroup function per call.
SLICE_ROWS = 100_000
SMALL_SLICE_ROWS = 3_000

GroupFunction = Callable[[pa.Table], pa.Table | None]
CogroupFunction = Callable[[pa.Table, pa.Table], pa.Table | None]


def get_schema_ddl(rows: DataFrame) -> str:
    """Return the schema of ``rows`` as a DDL string with all fields nullable, as this module's functions expect."""
    return rows.schema.toNullable().toDDL()


def map_chunks(
    rows: DataFrame,
    function: Callable[[Iterator[pa.Table]], Iterator[pa.Table]],
    schema: str,
    chunk_bytes: int = 0,
) -> DataFrame:
    """Apply ``function`` to each partition in non-empty chunks, buffering batches until they reach ``chunk_bytes``."""
    spark_schema, cast_to_schema = _result_type(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for result in function(_chunk_batches(batches, chunk_bytes)):
            yield from cast_to_schema(result).to_batches()

    return rows.mapInArrow(process_partition, spark_schema)


def map_groups(
    rows: DataFrame,
    key: str | Sequence[str],
    function: GroupFunction,
    schema: str,
    tasks: int,
    derived: Sequence[Column] = (),
) -> DataFrame:
    """Group ``rows`` by ``key`` and apply ``function`` to each group. The caller must ensure that groups are small.

    If given, the ``derived`` columns replace the non-key columns. They are computed after the shuffle and the sort.
    """
    spark_schema, cast_to_schema = _result_type(schema)
    keys = [key] if isinstance(key, str) else key
    rows = rows.repartition(tasks, *keys)
    if derived:
        aliased_keys = [F.col(name).alias(f"key_{i}") for i, name in enumerate(keys)]
        rows = rows.sortWithinPartitions(*keys).select(*aliased_keys, *derived)
        keys = rows.columns[: len(keys)]
    return rows.groupBy(*keys).applyInArrow(
        lambda group: cast_to_schema(function(group)), spark_schema
    )


def cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    function: CogroupFunction,
    schema: str,
    tasks: int,
) -> DataFrame:
    """Cogroup by ``keys`` and apply ``function`` to each pair of groups. The caller must ensure that they are small."""
    spark_schema, cast_to_schema = _result_type(schema)
    # Both sides often share lineage; toDF assigns new attribute IDs to avoid ambiguous column references.
    left_groups, right_groups = (
        df.toDF(*df.columns).repartition(tasks, *keys).groupBy(*keys)
        for df in (left, right)
    )
    return left_groups.cogroup(right_groups).applyInArrow(
        lambda lhs, rhs: cast_to_schema(function(lhs, rhs)), spark_schema
    )


def cogroup_in_slices(
    rows: DataFrame,
    shared: DataFrame,
    key: str,
    function: CogroupFunction,
    schema: str,
    n_rows: int,
    n_shared: int,
) -> DataFrame:
    """Call ``function(row_slice, shared_rows)`` per key, salting hot keys to split their ``rows`` into slices.

    A key's ``shared`` rows are replicated to each of its slices, so the caller must keep their number small.

    Args:
        rows: Input rows with a ``row_id``, which determines their salt. Large inputs are scanned twice.
        shared: Data needed by every row of a key, such as a model.
        key: The grouping column, present in both DataFrames.
        function: Returns a table matching ``schema``. It is not called for keys without ``rows``.
        schema: The output schema as a DDL string.
        n_rows: An upper bound on the number of ``rows`` per key, also used as an estimate of the total.
        n_shared: The number of ``shared`` rows. If below ``n_rows``, slices are made small enough to use all cores.
    """
    tasks = estimate_task_count(rows.sparkSession, max(n_rows, n_shared))
    slice_size = (
        min(SLICE_ROWS, max(SMALL_SLICE_ROWS, n_rows // tasks))
        if n_shared < n_rows
        else SLICE_ROWS
    )
    salt_cols = ["salt"] if n_rows > slice_size else []
    if salt_cols:
        rows, shared = salt_hot_keys(
            rows, shared, [key], slice_size, dealt_by=F.col("row_id")
        )

    def process_slice(row_slice: pa.Table, shared_rows: pa.Table) -> pa.Table | None:
        return (
            function(
                row_slice.drop_columns(salt_cols), shared_rows.drop_columns(salt_cols)
            )
            if row_slice.num_rows
            else None
        )

    return cogroup(rows, shared, [key, *salt_cols], process_slice, schema, tasks)


def _result_type(
    schema: str,
) -> tuple[StructType, Callable[[pa.Table | None], pa.Table]]:
    """Return ``schema`` as a StructType, and a function that casts a result to it (None becomes an empty table)."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def cast_to_schema(result: pa.Table | None) -> pa.Table:
        return (
            arrow_schema.empty_table()
            if result is None
            else result.select(arrow_schema.names).cast(arrow_schema)
        )

    return spark_schema, cast_to_schema


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= chunk_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
