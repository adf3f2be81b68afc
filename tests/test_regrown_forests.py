"""Tests that isolation forests for short series are rebuilt from their training rows instead of being stored."""

import pandas as pd
import pytest

from quotewatch.detectors import forest
from quotewatch.detectors.detect import fit
from quotewatch.detectors.settings import FOREST
from tests.clouds import POINT_CLOUDS
from tests.support import to_sorted_pandas, create_points_df


def test_short_series_scores_match_with_and_without_model_table(spark, monkeypatch):
    df = create_points_df(
        spark, POINT_CLOUDS["far outliers"][:300], name=["a", "b", None] * 100
    )

    def fit_and_score() -> pd.DataFrame:
        return to_sorted_pandas(
            fit(df.where("id < 240"), ["id"], by=["name"], settings=FOREST).score(df),
            "id",
        )

    with monkeypatch.context() as patch:
        patch.setattr(
            forest, "ModelTable", lambda *_: pytest.fail("The forests were stored.")
        )
        rebuilt_forest_scores = fit_and_score()
    monkeypatch.setattr(forest, "REGROWN_ROWS", 0)
    pd.testing.assert_frame_equal(
        rebuilt_forest_scores, fit_and_score(), check_exact=True
    )
