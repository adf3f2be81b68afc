"""Test helpers for comparing results and querying a data directory with DuckDB."""

import math
import os
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

# Datasets for the query tests: directories under TEST_DATA_DIR, or feeds generated by the tests.
DATASETS = os.environ.get("TEST_DATASETS", "sf0.001,awkward").split(",")
MINIMAL_DATASETS = ["empty", "single"]


class Dataset:
    """A directory of Parquet feeds, each registered as a DuckDB view."""

    def __init__(self, folder: Path | str):
        self.folder = str(folder)
        self._connection = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self._connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'"
            )

    def sql(self, statement: str):
        return self._connection.sql(statement)

    def frame(self, statement: str, *key: str) -> pd.DataFrame:
        return to_sorted_pandas(self.sql(statement).to_arrow_table(), *key)


def parametrize_queries(*queries: Callable):
    """Parametrize a test by query. The ``result`` fixture provides each query's output."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def create_points_df(spark: SparkSession, points: np.ndarray, **columns) -> DataFrame:
    """Create a DataFrame of points in shuffled order, with an ``id`` index and feature columns ``x0``, ``x1``, etc."""
    features = {f"x{i}": values for i, values in enumerate(points.T)}
    table = pa.table({"id": np.arange(len(points)), **features, **columns})
    return spark.createDataFrame(
        table.take(np.random.default_rng(1).permutation(len(points)))
    )


def collect_rows(data: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _as_arrow(data).columns)))


def to_sorted_pandas(data: DataFrame | pa.Table, *key: str) -> pd.DataFrame:
    return (
        _as_arrow(data)
        .sort_by([(name, "ascending") for name in key], null_placement="at_start")
        .to_pandas()
    )


def align_and_verify(result, expected: pd.DataFrame, *key: str) -> pd.DataFrame:
    """Sort the result by key, assert that it matches ``expected`` on their common columns, and return it."""
    actual = to_sorted_pandas(result, *key)
    common_cols = [name for name in actual if name in expected]
    pd.testing.assert_frame_equal(
        actual[common_cols],
        expected[common_cols].reset_index(drop=True),
        rtol=1e-9,
        atol=1e-11,
    )
    return actual


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a float tolerance for differences in summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same_value, got, wanted)
        ), f"{got} != {wanted}"


def _as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data if isinstance(data, pa.Table) else data.toArrow()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
