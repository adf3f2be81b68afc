"""Tests for nearest-neighbour search against brute force, on point clouds that are hard to partition."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from quotewatch.detectors.neighbours import cells, search
from quotewatch.detectors.neighbours.centres import gather_around_centres
from quotewatch.detectors.neighbours.kdtree import cut_into_leaves
from quotewatch.detectors.neighbours.peers import neighbour_lists
from quotewatch.detectors.neighbours.within_cell import nearest
from quotewatch.detectors.parcels import pack
from quotewatch.detectors.points import Points, feature_rows
from quotewatch.detectors.settings import CLASSIC_LOF
from tests import brute_force
from tests.clouds import POINT_CLOUDS
from tests.support import to_sorted_pandas, create_points_df


def collect_neighbour_ids(spark, points: np.ndarray, recall: float = 1.0) -> np.ndarray:
    df = create_points_df(spark, points)
    neighbours_df = neighbour_lists(
        df, "id", df.columns[1:], replace(CLASSIC_LOF, recall=recall)
    )
    return np.stack(to_sorted_pandas(neighbours_df, "id").neighbour_ids)


@given(
    arrays(
        float,
        st.tuples(st.integers(2, 400), st.integers(1, 4)),
        elements=st.one_of(
            st.integers(-3, 3), st.floats(-1e-5, 1e-5), st.floats(-1e13, 1e13)
        ),
    )
)
@settings(deadline=None, database=None, derandomize=True)
def test_search_within_a_cell_is_exact(points):
    indices, distances = brute_force.neighbours(points, points)
    actual = nearest(points, points, indices.shape[1])
    assert np.array_equal(actual[0], indices) and np.array_equal(actual[1], distances)


@pytest.mark.parametrize("noise", [1e-12, 1e-7, 3e-7])
def test_rounded_distance_ties_are_broken_by_index(noise):
    points = 7 + noise * POINT_CLOUDS["far outliers"]
    assert np.array_equal(
        nearest(points, points, 20)[0], brute_force.neighbours(points, points)[0]
    )


@pytest.mark.parametrize("divide", [cut_into_leaves, gather_around_centres])
@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_leaf_distance_is_lower_bound_on_member_distances(divide, cloud):
    points = POINT_CLOUDS[cloud]
    partitioner, leaves = divide(points, most=200, fewest=21)
    queries = 1.5 * points[::10]
    query_idx, leaf_idx, lower_bounds = partitioner.leaves_within(
        queries, np.full(len(queries), np.inf)
    )
    distances = np.sqrt(brute_force.squared_distances(queries, points))
    min_distances = np.column_stack(
        [distances[:, members].min(axis=1) for members in leaves]
    )
    assert min(map(len, leaves)) >= 21 and len(lower_bounds) == min_distances.size
    assert (lower_bounds <= min_distances[query_idx, leaf_idx] * (1 + 1e-12)).all()


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_search_across_cells_is_exact(spark, small_cells, cloud):
    assert np.array_equal(
        collect_neighbour_ids(spark, POINT_CLOUDS[cloud]),
        brute_force.neighbours(POINT_CLOUDS[cloud])[0],
    )


def test_partial_results_are_merged_across_arrow_batches(spark, small_cells):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    points = POINT_CLOUDS["lattice"][:600]
    assert np.array_equal(
        collect_neighbour_ids(session, points), brute_force.neighbours(points)[0]
    )


def test_cell_size_is_bounded_with_many_duplicate_points(spark, small_cells):
    df = create_points_df(spark, POINT_CLOUDS["heap"])
    cell_index = cells.Cells.build(
        Points.of(feature_rows(df, ["id"], df.columns[1:], CLASSIC_LOF), ["id"]), k=21
    )
    assert len(cell_index.levels) > 1
    assert (
        cell_index.members.groupBy("cell").count().agg(F.max("count")).first()[0]
        <= cells.CROWDED_CELL_ROWS
    )


@pytest.mark.parametrize("cloud", ["far outliers", "wide clusters"])
def test_approximate_search_recall_is_close_to_target(spark, small_cells, cloud):
    points = POINT_CLOUDS[cloud]
    neighbour_ids = collect_neighbour_ids(spark, points, recall=0.93)
    distances = np.round(
        np.linalg.norm(points[neighbour_ids] - points[:, None], axis=2), 6
    )
    assert (
        0.9 <= (distances <= brute_force.neighbours(points)[1][:, -1:]).mean() <= 0.97
    )


def test_unsplittable_cell_raises(spark, small_cells, monkeypatch):
    monkeypatch.setattr(
        cells, "_without_spare_copies", lambda df, k, most_copies: (df, True)
    )
    with pytest.raises(ArithmeticError, match="cannot be cut"):
        collect_neighbour_ids(spark, np.zeros((400, 1)))


def test_partial_results_are_packed_for_shuffle_and_merged_incrementally(
    spark, small_cells, monkeypatch
):
    points = POINT_CLOUDS["far outliers"][:600]
    map_chunks = search.map_chunks
    shuffled_cols = set()
    monkeypatch.setattr(search, "SLICE_ROWS", 10)
    monkeypatch.setattr(
        search,
        "map_chunks",
        lambda *args: shuffled_cols.update(args[0].columns) or map_chunks(*args),
    )
    assert np.array_equal(
        collect_neighbour_ids(spark, points), brute_force.neighbours(points)[0]
    )
    assert shuffled_cols == {"block", "parcel", "is_answer"}

    payloads = [
        pack(pa.table({"row_id": [7], "neighbours": [[n]], "distances": [[30.0 - n]]}))
        for n in range(30)
    ]
    [merged] = search._merge_sorted(
        [pa.table({"block": [0] * 30, "parcel": payloads})], k=2
    )
    assert merged.to_pylist() == [
        {"row_id": 7, "neighbours": [29, 28], "distances": [1.0, 2.0]}
    ]
