"""Compact serialisation of neighbour lists to reduce shuffle size.

Lists in the same block repeatedly reference the same few rows, at slowly increasing distances, which compresses
poorly in a row format. A parcel is a lossless, columnar Parquet payload holding lists from a single block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from quotewatch.detectors.arrays import (
    to_single_row_table,
    flatten_list_column,
    list_column,
    positions_by_label,
    with_columns,
)
from quotewatch.detectors.groups import map_chunks
from quotewatch.detectors.neighbours.within_cell import DECIMALS

# Bytes of neighbour lists that a task buffers before grouping them by block.
CHUNK_BYTES = 32 << 20

STEPS_PER_UNIT = 10.0**DECIMALS

PACKED_LISTS_SCHEMA = (
    "block bigint, parcel binary, owners array<bigint>, named array<bigint>"
)


def pack_neighbour_lists(lists: DataFrame) -> DataFrame:
    """Pack lists without a shuffle, tagging each ``parcel`` with row IDs (``owners``) and neighbour IDs (``named``)."""
    return map_blocks(lists, labelled_parcel, PACKED_LISTS_SCHEMA)


def map_blocks(
    lists: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each block's lists within each chunk of a partition, without a shuffle."""

    def process_partition(chunks: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for chunk in _align_chunks_to_blocks(chunks):
            blocks = map(
                chunk.combine_chunks().take,
                positions_by_label(chunk["block"].to_numpy()),
            )
            yield pa.concat_tables(map(func, blocks)).combine_chunks()

    return map_chunks(lists, process_partition, schema, CHUNK_BYTES)


def pack(lists: pa.Table) -> bytes:
    """Serialise lists to Parquet bytes, delta-encoding distances as fixed-point integers when that is lossless."""
    distances = flatten_list_column(lists, "distances")
    quantised = np.rint(np.minimum(distances * STEPS_PER_UNIT, 2.0**53)).astype(
        np.int64
    )
    if np.array_equal(quantised / STEPS_PER_UNIT, distances):
        lists = _with_distances(lists, np.diff(quantised, prepend=0))
    paths = {
        field.name: field.name + ".list.element" * pa.types.is_list(field.type)
        for field in lists.schema
    }
    encodings = {
        "use_dictionary": [paths.pop("neighbours")],
        "use_byte_stream_split": list(paths.values()),
    }
    sink = pa.BufferOutputStream()
    pq.write_table(
        lists,
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
        **encodings
    )
    return sink.getvalue().to_pybytes()


def unpack(parcel: bytes) -> pa.Table:
    """Deserialise neighbour lists written by ``pack``."""
    lists = pq.ParquetFile(pa.BufferReader(parcel)).read(use_threads=False)
    if pa.types.is_floating(lists["distances"].type.value_type):
        return lists
    return _with_distances(
        lists, np.cumsum(flatten_list_column(lists, "distances")) / STEPS_PER_UNIT
    )


def labelled_parcel(lists: pa.Table, wanted: np.ndarray | None = None) -> pa.Table:
    """Pack one block's lists into a ``PACKED_LISTS_SCHEMA`` row, optionally filtering by the ``wanted`` mask."""
    block_id = lists["block"][0].as_py()
    lists = lists if wanted is None else lists.filter(wanted)
    neighbours = pc.unique(flatten_list_column(lists, "neighbours")).to_numpy()
    return to_single_row_table(
        block=block_id,
        parcel=pack(lists),
        owners=lists["row_id"].to_numpy(),
        named=neighbours,
    )


def _align_chunks_to_blocks(chunks: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Carry each chunk's last, possibly incomplete block over to the next chunk, unless it is the only block."""
    carryover = []
    for chunk in chunks:
        chunk = pa.concat_tables([*carryover, chunk])
        block_ids = chunk["block"].to_numpy()
        other_block_idx = np.flatnonzero(block_ids != block_ids[-1])
        end = other_block_idx[-1] + 1 if len(other_block_idx) else len(block_ids)
        carryover = [chunk.slice(end)] if len(other_block_idx) else []
        yield chunk.slice(0, end)
    yield from carryover


def _with_distances(lists: pa.Table, values: np.ndarray) -> pa.Table:
    return with_columns(
        lists,
        distances=list_column(
            values, pc.list_value_length(lists["distances"]).to_numpy()
        ),
    )
