"""Tests that scoring short series uses a single shuffle containing only the input columns."""

import math
import re

import pytest

from quotewatch.detectors.detect import detect
from quotewatch.detectors.settings import Settings
from tests.support import assert_same_rows, get_physical_plan, collect_rows

SETTINGS = Settings(methods=("lof", "isolation_forest"), trees=5, neighbours=3)
GROUP_COLUMNS = ["hub.name", "draw"]


@pytest.fixture
def quotes(spark):
    """Synthetic series with null keys, invalid features, a single-row group and column names the detectors also use."""
    group_keys = [("north", 1), (None, 1), (None, None)]
    rows = [(i or None, *group_keys[i % 3], float(i**2 % 17)) for i in range(30)]
    rows += [(30, "north", 1, math.nan), (31, None, 1, None), (32, "alone", 1, 1.0)]
    return spark.createDataFrame(
        rows, "id bigint, `hub.name` string, draw int, features double"
    )


def test_feature_vectors_and_sampling_keys_are_not_shuffled(quotes):
    _, subplan = get_physical_plan(
        detect(quotes, ["id"], ["features"], GROUP_COLUMNS, SETTINGS)
    ).split("Exchange ")
    assert re.findall(r" AS ([\w.]+)#", subplan.splitlines()[1]) == quotes.columns


def test_null_key_series_scores_match_ungrouped_scores(quotes):
    scored_df = detect(quotes, ["id"], ["features"], GROUP_COLUMNS, SETTINGS)
    ungrouped_df = detect(
        quotes.filter("draw is null"), ["id"], ["features"], settings=SETTINGS
    )
    assert_same_rows(
        collect_rows(scored_df.filter("draw is null")), collect_rows(ungrouped_df)
    )
    assert_same_rows(
        collect_rows(scored_df.select("id")), [(i or None,) for i in range(30)]
    )


def test_empty_input_returns_no_scores_and_duplicate_keys_are_rejected(quotes):
    assert detect(
        quotes.limit(0), ["id"], ["features"], GROUP_COLUMNS, SETTINGS
    ).isEmpty()
    with pytest.raises(ValueError, match="does not identify"):
        detect(quotes.union(quotes), ["id"], ["features"], GROUP_COLUMNS, SETTINGS)
