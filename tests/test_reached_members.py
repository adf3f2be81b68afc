"""Tests that cross-cell neighbour search only shuffles candidate points near the cell boundary."""

import numpy as np
import pytest

from quotewatch.detectors.neighbours import search
from tests import brute_force
from tests.test_neighbours import collect_neighbour_ids


def test_candidates_outside_every_search_radius_are_not_shuffled(spark, monkeypatch):
    points = np.random.default_rng(6).uniform(size=(4000, 2)) * [100, 1]
    cogroup = search.cogroup_in_slices
    counts = []
    monkeypatch.setattr(search, "SLICE_ROWS", 1000)
    monkeypatch.setattr(
        search,
        "cogroup_in_slices",
        lambda *args: counts.append(args[1].count()) or cogroup(*args),
    )
    assert np.array_equal(
        collect_neighbour_ids(spark, points), brute_force.neighbours(points)[0]
    )
    assert 0 < sum(counts) < 1000


@pytest.mark.parametrize("step", [1e-6, 1])
def test_finds_tied_neighbours_at_search_radius_boundary(
    spark, small_cells, monkeypatch, step
):
    points = step * np.random.default_rng(7).integers(14, size=(400, 2)).astype(float)
    monkeypatch.setattr(search, "SLICE_ROWS", 100)
    assert np.array_equal(
        collect_neighbour_ids(spark, points), brute_force.neighbours(points)[0]
    )
