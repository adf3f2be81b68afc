"""Conversions between Arrow batches and NumPy arrays within Spark tasks."""

from typing import Any

import numpy as np
import pyarrow as pa


def flatten_list_column(rows: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a 1-D array in row order."""
    return rows[name].combine_chunks().flatten().to_numpy()


def feature_matrix(rows: pa.Table, name: str = "features") -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list. The table must not be empty."""
    return flatten_list_column(rows, name).reshape(rows.num_rows, -1)


def list_column(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def with_columns(rows: pa.Table, **columns: Any) -> pa.Table:
    """Return a table with the given columns replaced or appended, preserving column order."""
    return pa.table({**dict(zip(rows.column_names, rows.columns)), **columns})


def to_single_row_table(**fields: Any) -> pa.Table:
    """Build a single-row table, flattening arrays into list columns."""
    return pa.table(
        {
            name: (
                list_column(value.ravel(), np.array([value.size]))
                if isinstance(value, np.ndarray)
                else [value]
            )
            for name, value in fields.items()
        }
    )


def row_to_dict(rows: pa.Table, index: int) -> dict[str, Any]:
    """Convert a row to a dict with lists as flat arrays; the inverse of ``to_single_row_table``."""
    scalars = {name: rows[name][index] for name in rows.column_names}
    return {
        name: (
            scalar.values.to_numpy()
            if isinstance(scalar, pa.ListScalar)
            else scalar.as_py()
        )
        for name, scalar in scalars.items()
    }


def row_blocks(n_rows: int, block_size: int) -> list[slice]:
    """Split ``n_rows`` rows into consecutive slices to bound the size of intermediate matrices."""
    return [slice(start, start + block_size) for start in range(0, n_rows, block_size)]


def positions_by_label(labels: np.ndarray) -> list[np.ndarray]:
    """Return the indices grouped by label, in ascending label order."""
    order = np.argsort(labels, kind="stable")
    sorted_labels = labels[order]
    return np.split(order, np.flatnonzero(sorted_labels[1:] != sorted_labels[:-1]) + 1)


def index_within_group(sorted_labels: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based index within its group. Labels must be non-negative and sorted ascending."""
    counts = np.bincount(sorted_labels)
    return np.arange(len(sorted_labels)) - (np.cumsum(counts) - counts)[sorted_labels]
