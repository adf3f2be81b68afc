"""Tests that neighbour keys are resolved without shuffling the exploded pairs or unused columns."""

import pytest

from quotewatch.detectors import points
from quotewatch.detectors.neighbours.peers import nearest_neighbours
from quotewatch.operators import skew
from tests import brute_force
from tests.clouds import POINT_CLOUDS
from tests.support import get_physical_plan, collect_rows

KEY_COLUMNS = ["hub", "block"]

# Synthetic composite keys in ascending order, with nulls in both columns.
KEY_VALUES = [
    (hub, block) for hub in (None, "", "north", "south") for block in (None, *range(99))
]


def create_keyed_df(spark, cloud):
    feature_cols = [f"x{i}" for i in range(cloud.shape[1])]
    rows = [(*key, "unused", *point) for key, point in zip(KEY_VALUES, cloud.tolist())]
    rows.append(("unusable", 0, None, *[None] * len(feature_cols)))
    schema = ", ".join(
        [
            "hub string, block int, remark string",
            *[f"{name} double" for name in feature_cols],
        ]
    )
    return spark.createDataFrame(rows[::-1], schema), feature_cols


@pytest.mark.parametrize(
    ("cloud", "broadcast_rows"),
    [("far outliers", 0), ("heap", 0), ("heap", len(KEY_VALUES))],
)
def test_pairs_are_exact_and_exploded_after_last_shuffle(
    spark, small_cells, monkeypatch, cloud, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    cloud = POINT_CLOUDS[cloud][: len(KEY_VALUES)]
    df, feature_cols = create_keyed_df(spark, cloud)
    pairs_df = nearest_neighbours(df, KEY_COLUMNS, feature_cols)
    assert (
        "Exchange hashpartitioning"
        not in get_physical_plan(pairs_df).split("Generate posexplode")[0]
    )
    assert pairs_df.columns == [
        *KEY_COLUMNS,
        "rank",
        "neighbour_hub",
        "neighbour_block",
        "distance",
    ]
    indices, distances = brute_force.neighbours(cloud)
    expected = [
        (*key, rank + 1, *KEY_VALUES[neighbour_idx], distances[row_idx, rank].item())
        for row_idx, key in enumerate(KEY_VALUES)
        for rank, neighbour_idx in enumerate(indices[row_idx])
    ]
    assert sorted(collect_rows(pairs_df), key=repr) == sorted(expected, key=repr)


def test_unused_columns_are_pruned_before_assigning_row_ids(spark, monkeypatch):
    with_row_ids, input_dfs = points.with_row_ids, []
    monkeypatch.setattr(
        points,
        "with_row_ids",
        lambda df, key: input_dfs.append(df) or with_row_ids(df, key),
    )
    keyed_df, feature_cols = create_keyed_df(spark, POINT_CLOUDS["heap"][:3])
    assert nearest_neighbours(keyed_df, KEY_COLUMNS, feature_cols).count() == 6
    assert (
        input_dfs[0].columns == ["source", "features"]
        and input_dfs[0].select("source.*").columns == KEY_COLUMNS
    )


def test_single_row_has_no_neighbours_and_duplicate_keys_are_rejected(
    spark, nothing_fits
):
    df, feature_cols = create_keyed_df(spark, POINT_CLOUDS["heap"][:1])
    assert all(
        nearest_neighbours(input_df, KEY_COLUMNS, feature_cols).isEmpty()
        for input_df in (df, df.limit(0))
    )
    with pytest.raises(ValueError, match="does not identify"):
        nearest_neighbours(df.union(df), KEY_COLUMNS, feature_cols)
