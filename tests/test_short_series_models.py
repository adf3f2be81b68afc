"""Tests that the LOF model for a short series is stored as one row and scores new rows in a single pass."""

from dataclasses import replace

import pandas as pd
import pytest

from quotewatch.detectors import lof
from quotewatch.detectors.detect import fit
from quotewatch.detectors.settings import CLASSIC_LOF
from quotewatch.detectors.store import SavedDetector
from tests.clouds import POINT_CLOUDS
from tests.support import to_sorted_pandas, create_points_df


def test_saved_short_series_models_match_knn_search_without_joining_neighbour_lists(
    spark, warehouse, monkeypatch
):
    df = create_points_df(
        spark, POINT_CLOUDS["heap"][:400], name=["long", "long", "short", None] * 100
    )
    saved_detector = SavedDetector(warehouse, "by_name")

    def fit_and_score(short_series_rows: int) -> pd.DataFrame:
        settings = replace(CLASSIC_LOF, short_series_rows=short_series_rows)
        saved_detector.save(
            fit(df.where("id < 300"), ["id"], by=["name"], settings=settings)
        )
        return to_sorted_pandas(saved_detector.load().score(df), "id")

    knn_search_scores = fit_and_score(0)
    pd.testing.assert_frame_equal(fit_and_score(100), knn_search_scores, rtol=1e-12)
    monkeypatch.setattr(
        lof, "join_lists", lambda *_, **__: pytest.fail("Lists were joined.")
    )
    pd.testing.assert_frame_equal(fit_and_score(1000), knn_search_scores, rtol=1e-12)
    assert saved_detector.tables()["lof/short_series"].count() == 3
