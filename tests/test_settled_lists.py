"""Tests that local outlier factors for a block's interior rows are computed without shuffling their neighbour lists."""

import numpy as np
import pyarrow as pa
import pytest

from quotewatch.detectors import densities, parcels
from quotewatch.detectors.neighbours.within_cell import nearest
from quotewatch.operators import skew
from tests.support import to_sorted_pandas


@pytest.mark.parametrize("as_new, border", [(False, 0), (True, 0), (True, np.inf)])
def test_only_neighbour_lists_near_block_boundary_are_shuffled(
    spark, monkeypatch, as_new, border
):
    points = np.random.default_rng(4).uniform(-1, 1, size=(4000, 2))
    indices, distances = nearest(points, points, 21)
    columns = {"block": 1 * (points[:, 0] > border), "row_id": np.arange(4000)}
    knn_df = spark.createDataFrame(
        pa.table({**columns, "neighbours": list(indices), "distances": list(distances)})
    )

    def compute_lof() -> np.ndarray:
        joined = densities.join_lists(knn_df.coalesce(1), 4000, 4000)
        densities_df = joined.densities()
        return np.hstack(
            [
                to_sorted_pandas(df, "row_id")
                for df in (densities_df, joined.scores(densities_df, as_new))
            ]
        )

    broadcast_result = compute_lof()
    cogroup = densities.cogroup
    shuffled_dfs = []
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(
        densities,
        "cogroup",
        lambda *args: shuffled_dfs.append(args[0]) or cogroup(*args),
    )
    np.testing.assert_allclose(compute_lof(), broadcast_result, rtol=1e-12)
    list_counts = [
        sum(len(parcels.unpack(row.parcel)) for row in df.collect())
        for df in shuffled_dfs
    ]
    assert len(list_counts) == 2 and max(list_counts) < 800


def test_blocks_are_not_split_across_chunks():
    chunks = [
        pa.table({"block": blocks}) for blocks in ([1, 1, 2], [2, 3, 3], [3, 3], [4, 5])
    ]
    aligned_chunks = [
        chunk["block"].to_pylist() for chunk in parcels._align_chunks_to_blocks(chunks)
    ]
    assert aligned_chunks == [[1, 1], [2, 2], [3, 3, 3, 3], [4], [5]]
