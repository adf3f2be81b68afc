"""Tests for the two expensive steps in flagging price moves: daily medians and bulk isolation forest scoring."""

from dataclasses import replace

import numpy as np
import pytest

from quotewatch.detectors import forest
from quotewatch.detectors.settings import FOREST
from quotewatch.operators.moves import compute_daily_prices
from tests.clouds import POINT_CLOUDS
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def test_daily_medians_of_current_quotes_use_single_shuffle(spark):
    daily_df = compute_daily_prices(spark.sql("""
            SELECT *, date '2024-01-01' AS quote_date, timestamp_ntz '2024-01-02' AS landed_at
            FROM VALUES (1, 1, 1, 9D), (2, 1, 1, 1D), (3, 1, null, 2D), (4, 1, 2, 7D), (4, 1, 2, 7D), (5, 2, 1, 1D),
                (6, 2, 2, 4D), (7, 2, 3, 8D), (8, 2, 3, double('NaN')), (9, 3, 1, 5D), (10, 4, 1, null)
                AS quotes(record_id, hub_id, reporter_id, price)"""))
    assert get_physical_plan(daily_df).count(
        "Exchange "
    ) == 1 and "ExistingRDD" not in get_physical_plan(daily_df)
    assert_same_rows(
        collect_rows(daily_df.select("hub_id", "price")), [(1, 2.0), (2, 2.5), (3, 5.0)]
    )


@pytest.mark.parametrize("tree_rows", [2, 256, 600])
@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_split_sweep_scores_exactly_match_tree_traversal(monkeypatch, cloud, tree_rows):
    points = POINT_CLOUDS[cloud]
    nodes = forest.fit_forest(
        points, np.arange(len(points)), replace(FOREST, tree_rows=tree_rows)
    )
    query_points = np.vstack(
        [points[:1500], np.tile(nodes.split_value[:500, None], points.shape[1])]
    )
    traversal_scores = forest.forest_scores(nodes, query_points)
    monkeypatch.setattr(forest, "FEWEST_SWEPT_ROWS", 0)
    monkeypatch.setattr(forest, "MOST_SWEPT_ROWS", 1100)
    assert np.array_equal(forest.forest_scores(nodes, query_points), traversal_scores)
