"""Tests that fitting and scoring match the brute-force reference regardless of how the work is partitioned."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException

from quotewatch.detectors import groups, svm
from quotewatch.detectors.detect import detect, fit
from quotewatch.detectors.reports import scatter_bins
from quotewatch.detectors.settings import (
    CLASSIC_LOF,
    FOREST,
    SVM,
    SVM_SOLVERS,
    Settings,
    UnknownMethodError,
)
from quotewatch.detectors.store import MissingModelError, SavedDetector
from quotewatch.detectors.tables import detect_table, train
from tests.brute_force import assert_forest, assert_lof, assert_svm
from tests.clouds import POINT_CLOUDS
from tests.support import to_sorted_pandas, create_points_df

SCORE_COLUMNS = ["forest_score", "lof_score", "svm_score"]


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed data: one dominant series, one with a null key, several short ones and one too short to fit."""
    series_names = (
        ["hot"] * 900
        + [None] * 150
        + ["small"] * 40
        + ["five"] * 5
        + ["pair"] * 2
        + ["alone"]
    )
    return create_points_df(
        spark, POINT_CLOUDS["heap"][: len(series_names)], name=series_names
    )


def test_scores_long_and_short_series_without_broadcast(lopsided, nothing_fits):
    settings = Settings(svm_solver="exact", short_series_rows=100)
    scored = to_sorted_pandas(
        detect(lopsided, ["id"], by=["name"], settings=settings), "id"
    )
    assert len(scored) == 1097
    for _, series in scored.groupby("name", dropna=False):
        points = series[["x0", "x1"]].to_numpy()
        assert_forest(series.forest_score, series.forest_anomaly, points)
        assert_lof(series.lof_score, series.lof_anomaly, points, points)
        assert_svm(series.svm_score, series.svm_anomaly, points, exact=True)


def test_scores_are_independent_of_partitioning_and_other_series(lopsided):
    grouped = to_sorted_pandas(
        detect(lopsided, ["id"], by=["name"]).where("name = 'hot'"), "id"
    )
    isolated = to_sorted_pandas(
        detect(lopsided.where("name = 'hot'").repartition(5), ["id"]), "id"
    )
    pd.testing.assert_frame_equal(
        grouped[SCORE_COLUMNS], isolated[SCORE_COLUMNS], rtol=1e-12, atol=1e-6
    )


def test_task_retries_do_not_change_results(spark, monkeypatch, many_partitions):
    df = create_points_df(spark, POINT_CLOUDS["heap"])
    original_result_type = groups._result_type
    expected = to_sorted_pandas(detect(df, ["id"]), "id")

    def flaky_result_type(schema: str):
        spark_schema, conform = original_result_type(schema)

        def conform_on_retry(result):
            if (
                TaskContext.get().partitionId() == 1
                and TaskContext.get().attemptNumber() == 0
            ):
                raise OSError("executor lost")
            return conform(result)

        return spark_schema, conform_on_retry

    monkeypatch.setattr(groups, "_result_type", flaky_result_type)
    pd.testing.assert_frame_equal(to_sorted_pandas(detect(df, ["id"]), "id"), expected)


def test_ties_are_broken_by_composite_key_across_partitions(spark, many_partitions):
    points = POINT_CLOUDS["lattice"][:500]
    df = create_points_df(spark, points).selectExpr(
        "nullif(string(id div 100), '0') as a", "id % 100 - 50 as b", "*"
    )
    scored = to_sorted_pandas(
        detect(df, ["a", "b"], ["x0", "x1", "x2"], settings=CLASSIC_LOF), "id"
    )
    assert_lof(scored.lof_score, scored.lof_anomaly, points)


@pytest.mark.parametrize("cloud", ["far outliers", "heap", "uneven units"])
def test_svm_is_near_optimal_when_series_exceeds_pilot_sample(
    spark, monkeypatch, cloud
):
    monkeypatch.setattr(svm, "PILOT_ROWS", 400)
    monkeypatch.setattr(svm, "ATTEMPTS", ((400, 256), (800, 512)))
    points = POINT_CLOUDS[cloud][:1200]
    scored = to_sorted_pandas(
        detect(create_points_df(spark, points), ["id"], settings=SVM), "id"
    )
    assert_svm(scored.svm_score, scored.svm_anomaly, points)


@pytest.mark.parametrize("solver", SVM_SOLVERS)
def test_svm_scores_match_across_execution_paths(spark, solver):
    df = create_points_df(
        spark, np.random.default_rng(0).normal(size=(6000, 12)), name=["one"] * 6000
    )
    settings = replace(SVM, svm_solver=solver)
    expected = to_sorted_pandas(detect(df, ["id"], settings=settings), "id")
    detector = fit(df, ["id"], settings=settings)
    for scored_df in (
        detect(df, ["id"], by=["name"], settings=settings),
        detector.score(df),
    ):
        np.testing.assert_allclose(
            to_sorted_pandas(scored_df, "id").svm_score, expected.svm_score, atol=1e-6
        )


def test_svm_solver_raises_when_error_or_row_limit_is_exceeded(spark, monkeypatch):
    df = create_points_df(spark, POINT_CLOUDS["wide clusters"][::4])
    monkeypatch.setattr(svm, "ATTEMPTS", ((100, 10), (200, 20)))
    monkeypatch.setattr(svm, "EXACT_ROWS", 500)
    with pytest.raises(ArithmeticError, match="unexplained"):
        detect(df, ["id"], settings=SVM)
    with pytest.raises(ValueError, match="exact solver takes"):
        detect(df, ["id"], settings=replace(SVM, svm_solver="exact"))


def test_keyless_scores_are_independent_of_row_order(spark):
    df = create_points_df(spark, POINT_CLOUDS["heap"]).drop("id")
    first, second = (
        to_sorted_pandas(detect_table(input_df), "row_no")
        for input_df in (df, df.orderBy("x1"))
    )
    pd.testing.assert_frame_equal(first, second)


def test_saved_detector_applies_training_preprocessing_to_new_rows(spark, warehouse):
    saved = SavedDetector(warehouse, "prepared")
    df = spark.range(3).selectExpr("nullif(2 * id, 2) as x")
    saved.save(
        train(df, null_policy="mean", scale=True, sample_size=10, settings=FOREST)
    )
    scored = to_sorted_pandas(
        saved.load().score(spark.sql("VALUES (1, null), (2, 10) AS later(id, x)")), "id"
    )
    np.testing.assert_allclose(
        scored[["x", "n_filled", "z_x"]], [[2, 1, 0], [10, 0, 8 / np.std([0, 2, 4])]]
    )
    with pytest.raises(ValueError, match="lack the columns"):
        saved.load().score(spark.range(1))


@pytest.mark.parametrize("short", [100, 20_000])
def test_saved_detector_matches_original_and_keeps_unknown_series(
    warehouse, lopsided, small_cells, short
):
    saved = SavedDetector(warehouse, "lopsided")
    settings = Settings(short_series_rows=short)
    with pytest.raises(MissingModelError):
        saved.load()
    detector = fit(lopsided.where("id % 4 > 0"), ["id"], by=["name"], settings=settings)
    holdout_df = lopsided.where("id % 4 = 0")
    saved.save(detector)
    scored = to_sorted_pandas(saved.load().score(holdout_df), "id")
    pd.testing.assert_frame_equal(
        scored, to_sorted_pandas(detector.score(holdout_df), "id")
    )
    assert list(scored.name[scored.lof_score.isna()]) == ["pair"]

    hot_series = scored[scored.name == "hot"]
    points = POINT_CLOUDS["heap"][:900]
    assert_lof(
        hot_series.lof_score,
        hot_series.lof_anomaly,
        points[np.arange(900) % 4 > 0],
        points[::4],
    )


def test_single_task_fit_matches_distributed_fit(lopsided, small_cells):
    def fit_and_score(short_rows: int) -> pd.DataFrame:
        detector = fit(
            lopsided,
            ["id"],
            by=["name"],
            settings=replace(CLASSIC_LOF, short_series_rows=short_rows),
        )
        return to_sorted_pandas(
            detector.score(lopsided.withColumn("x0", lopsided.x0 + 0.01)), "id"
        )

    distributed_scores = fit_and_score(1)
    for short_rows in (100, 1000):
        pd.testing.assert_frame_equal(
            fit_and_score(short_rows), distributed_scores, rtol=1e-12
        )


def test_ungrouped_detection_checkpoints_only_rows_and_scores(spark, monkeypatch):
    df = create_points_df(spark, POINT_CLOUDS["heap"])
    checkpoints = []
    checkpoint = type(df).checkpoint
    monkeypatch.setattr(
        type(df),
        "checkpoint",
        lambda self: checkpoints.append(self.columns) or checkpoint(self),
    )
    detect(df, ["id"], settings=Settings(methods=("isolation_forest", "ocsvm")))
    assert ["source" in columns for columns in checkpoints] == [True, True]


def test_large_input_is_scored_in_slices_against_small_model(spark):
    train_points = POINT_CLOUDS["lattice"][:300]
    test_points = np.tile(POINT_CLOUDS["far outliers"], (3, 1))
    detector = fit(create_points_df(spark, train_points), ["id"], settings=CLASSIC_LOF)
    scored = to_sorted_pandas(
        detector.score(create_points_df(spark, test_points)), "id"
    )
    assert len(test_points) > 2 * groups.SMALL_SLICE_ROWS
    assert_lof(scored.lof_score, scored.lof_anomaly, train_points, test_points)


def test_small_input_is_scored_against_relevant_cells_of_large_model(spark):
    train_points = POINT_CLOUDS["far outliers"]
    test_points = np.array([[0.0, 0.0, 0.0], [50.0, -50.0, 1e6]])
    detector = fit(create_points_df(spark, train_points), ["id"], settings=CLASSIC_LOF)
    scored = to_sorted_pandas(
        detector.score(create_points_df(spark, test_points)), "id"
    )
    assert_lof(scored.lof_score, scored.lof_anomaly, train_points, test_points)


def test_extreme_outlier_requires_clamping_and_ranks_first(spark):
    points = np.r_[[[1e300, -1e300]], POINT_CLOUDS["heap"][:300]]
    with pytest.raises(SparkRuntimeException, match="A feature exceeds"):
        detect(create_points_df(spark, points), ["id"])
    scored = to_sorted_pandas(
        detect(create_points_df(spark, points), ["id"], settings=Settings(clamp=True)),
        "id",
    )
    assert np.isfinite(scored[SCORE_COLUMNS]).all(axis=None)
    assert list(scored[SCORE_COLUMNS].idxmax()) == [0, 0, 0]


def test_identical_rows_get_finite_scores_and_are_not_flagged(spark):
    scored = to_sorted_pandas(
        detect(create_points_df(spark, np.full((30, 1), 3.5)), ["id"]), "id"
    )
    np.testing.assert_allclose(scored[SCORE_COLUMNS], [[0.5, 1, 0]] * 30)
    assert not scored.filter(like="_anomaly").any(axis=None)


def test_contamination_and_seed_are_configurable(spark):
    df = create_points_df(spark, POINT_CLOUDS["far outliers"][:1000])
    default = to_sorted_pandas(detect(df, ["id"], settings=FOREST), "id")
    custom = to_sorted_pandas(
        detect(df, ["id"], settings=replace(FOREST, contamination=0.2, seed=1)), "id"
    )
    assert (default.forest_anomaly.sum(), custom.forest_anomaly.sum()) == (50, 200)
    assert not default.forest_score.equals(custom.forest_score)


def test_arbitrary_column_names_and_types_pass_through(spark):
    df = spark.range(50).selectExpr(
        "decimal(id * id) as `Market Cap.`",
        "id % 7 as features",
        "map(1, 2) as source",
        "now() as row_id",
    )
    scored_df = detect_table(df, null_policy="zero", scale=True, sample_size=30)
    assert scored_df.select([f"`{name}`" for name in df.columns]).count() == 50
    assert scored_df.where("in_sample").count() == 30


def test_scatter_bins_require_two_features(spark):
    scored_df = spark.range(5).selectExpr(
        "id as x", "7 as constant", "int(id = 4) as lof_anomaly"
    )
    assert scatter_bins(scored_df, ["x"]).isEmpty()
    bins = to_sorted_pandas(scatter_bins(scored_df, ["constant", "x"]), "y_bin")
    assert (list(bins.x_bin), list(bins.y_bin), list(bins.n_lof)) == (
        [0] * 5,
        [0, 10, 20, 30, 39],
        [0, 0, 0, 0, 1],
    )


@pytest.mark.parametrize("by", [[], ["part"]])
def test_duplicate_key_is_rejected(spark, by):
    with pytest.raises(ValueError, match="does not identify"):
        detect(
            spark.range(1001).selectExpr(
                "id % 1000 as day", "id as x", "id % 2 as part"
            ),
            ["day"],
            by=by,
        )


def test_settings_normalise_method_names_and_reject_invalid_values():
    assert Settings(methods=("LOF", "lof")).methods == ("lof",)
    with pytest.raises(UnknownMethodError):
        Settings(methods=("foo",))
    with pytest.raises(ValueError, match="contamination"):
        Settings(contamination=0)
