"""Tests that neighbour lists are serialised compactly and losslessly for shuffles."""

import numpy as np
import pyarrow as pa
import pytest

from quotewatch.detectors import densities
from quotewatch.detectors.neighbours.within_cell import nearest
from quotewatch.detectors.parcels import pack, unpack
from quotewatch.operators import skew
from tests.support import to_sorted_pandas


def random_neighbour_lists(scale: float) -> pa.Table:
    rng = np.random.default_rng(3)
    points = scale * rng.normal(size=(2000, 3))
    ids = np.sort(rng.choice(1 << 40, 2000, replace=False))
    indices, distances = nearest(points, points, 21)
    block = (points[:, 0] > 0).astype(np.int64)
    return pa.table(
        {
            "block": block,
            "row_id": ids,
            "neighbours": list(ids[indices]),
            "distances": list(distances),
        }
    )


@pytest.mark.parametrize("scale", [0, 1e-6, 1, 1e9, 1e13, 1e99])
def test_pack_unpack_round_trip_is_lossless(scale):
    neighbour_lists = random_neighbour_lists(scale)
    assert unpack(pack(neighbour_lists)).to_pydict() == neighbour_lists.to_pydict()


def test_packed_size_is_under_five_bytes_per_entry():
    assert len(pack(random_neighbour_lists(1))) < 5 * 21 * 2000


def test_lof_cogroups_packed_lists_with_only_cross_block_densities(spark, monkeypatch):
    df = spark.createDataFrame(random_neighbour_lists(1)).repartition(3)
    cogroup = densities.cogroup
    cogroup_inputs = []
    broadcast_result = to_sorted_pandas(
        densities.compute_classic_lof(df, 2000), "row_id"
    )
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(
        densities,
        "cogroup",
        lambda *args: cogroup_inputs.append(args[:2]) or cogroup(*args),
    )
    cogroup_result = to_sorted_pandas(densities.compute_classic_lof(df, 2000), "row_id")
    np.testing.assert_allclose(
        cogroup_result.factor, broadcast_result.factor, rtol=1e-12
    )
    assert [(left.columns, right.count() < 1000) for left, right in cogroup_inputs] == [
        (["block", "parcel"], True)
    ] * 2
