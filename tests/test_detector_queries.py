"""Test randomised and approximate queries against brute-force reference implementations."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotewatch.queries import (
    all_queries,
    anomalies,
    deliveries,
    detectors,
    features,
    inputs_sql,
    jobs,
)
from quotewatch.sources.feeds import MARKET_FEEDS, VOLATILITY
from tests import brute_force
from tests.awkward_feeds import write_feed
from tests.brute_force import assert_forest, assert_svm
from tests.support import (
    MINIMAL_DATASETS,
    align_and_verify,
    parametrize_queries,
    to_sorted_pandas,
)
from tests.test_queries_match_sql import SQL_BY_QUERY

OHLC_COLUMNS = ["vix_open", "vix_high", "vix_low", "vix_close"]
HUB_MONTH_KEY = ["hub_id", "year", "month"]
PRICE_COLUMNS = ["avg_price", "max_price", "min_price"]


@parametrize_queries(detectors.forest_whole_table)
def test_global_forest_scores_all_bars(dataset, result):
    bars = dataset.frame(inputs_sql.VALID_BARS, "record_id")
    scored = align_and_verify(result, bars, "record_id")
    assert_forest(
        scored.score,
        scored.anomaly,
        bars[OHLC_COLUMNS].to_numpy(),
        cutoff=scored.cutoff,
    )
    np.testing.assert_allclose(
        scored.cutoff, np.quantile(scored.score, 0.95), rtol=1e-12
    )
    assert (scored.groupby(OHLC_COLUMNS).score.nunique() == 1).all()


@parametrize_queries(detectors.forest_per_series)
def test_fits_one_forest_per_hub(dataset, result):
    quotes = (
        dataset.frame(inputs_sql.VALID_GAS_QUOTES, "record_id")
        .groupby("hub_id")
        .filter(lambda hub: len(hub) > 1)
    )
    scored = align_and_verify(result, quotes, "record_id").assign(
        day_number=quotes.day_number.to_numpy()
    )
    for _, hub in scored.groupby("hub_id"):
        assert_forest(hub.score, hub.anomaly, hub[["day_number", "price"]].to_numpy())


@parametrize_queries(detectors.forest_model_table)
def test_saved_nodes_form_valid_trees(dataset, result):
    months = dataset.frame(inputs_sql.VALID_GAS_MONTHS, *HUB_MONTH_KEY)
    nodes = {(node["tree"], node["node"]): node for node in result.to_pylist()}
    sample_size = min(256, len(months))
    assert len(nodes) == result.num_rows
    assert [nodes[tree_id, 1]["n_rows"] for tree_id in range(100)] == [
        sample_size
    ] * 100
    for (tree_id, node_id), node in nodes.items():
        children = [
            nodes[tree_id, child_id]
            for child_id in (2 * node_id, 2 * node_id + 1)
            if (tree_id, child_id) in nodes
        ]
        assert node["n_rows"] >= 1 and (
            node_id == 1 or (tree_id, node_id // 2) in nodes
        )
        assert node_id.bit_length() - 1 <= np.ceil(np.log2(sample_size))
        if node["feature"] is None:
            assert node["split_value"] is None and not children
        else:
            assert (
                months[node["feature"]].min()
                <= node["split_value"]
                < months[node["feature"]].max()
            )
            assert (
                len(children) == 2
                and sum(child["n_rows"] for child in children) == node["n_rows"]
            )


@parametrize_queries(detectors.forest_score_new_rows)
def test_saved_forest_scores_unseen_months(dataset, result):
    months = dataset.frame(inputs_sql.VALID_GAS_MONTHS, *HUB_MONTH_KEY)
    train = months[months.year < 2025]
    test = months[months.year >= 2025]
    scored = align_and_verify(result, test, *HUB_MONTH_KEY)
    assert_forest(
        scored.score,
        scored.anomaly,
        train[PRICE_COLUMNS].to_numpy(),
        test[PRICE_COLUMNS].to_numpy(),
        scored.cutoff,
    )


@parametrize_queries(deliveries.stream_score_forest)
def test_saved_forest_scores_streaming_bars(dataset, result):
    bars = dataset.frame(inputs_sql.VALID_BARS, "record_id")
    is_train = bars.landed_at < datetime(2025, 1, 1)
    scored = align_and_verify(result, bars[~is_train], "record_id")
    points = bars[OHLC_COLUMNS].to_numpy()
    assert_forest(
        scored.score, scored.anomaly, points[is_train], points[~is_train], scored.cutoff
    )


@parametrize_queries(detectors.forest_keyless_table)
def test_keyless_rows_are_numbered_and_scored(dataset, result):
    feature_cols = result.column_names[1:-2]
    finite_filter = " AND ".join(f"isfinite({name}::DOUBLE)" for name in feature_cols)
    line_items = dataset.frame(
        f"SELECT * FROM lineitem WHERE {finite_filter}", *feature_cols
    ).select_dtypes("number")
    scored = align_and_verify(result, line_items, *feature_cols)
    assert feature_cols == list(line_items) and sorted(scored.row_no) == list(
        range(len(line_items))
    )
    assert_forest(scored.score, scored.anomaly, line_items.to_numpy())


@parametrize_queries(detectors.svm_whole_table)
def test_global_svm_scores_all_bars(dataset, result):
    bars = dataset.frame(inputs_sql.VALID_BARS, "record_id")
    scored = align_and_verify(result, bars, "record_id")
    assert_svm(scored.score, scored.anomaly, bars[OHLC_COLUMNS].to_numpy())


@parametrize_queries(detectors.svm_per_series)
def test_svm_weights_are_optimal_per_hub(dataset, result):
    months = (
        dataset.frame(inputs_sql.VALID_GAS_MONTHS, *HUB_MONTH_KEY)
        .groupby("hub_id")
        .filter(lambda hub: len(hub) > 1)
    )
    for _, hub in align_and_verify(result, months, *HUB_MONTH_KEY).groupby("hub_id"):
        prices = hub[PRICE_COLUMNS].to_numpy()
        assert_svm(hub.score, hub.anomaly, prices, exact=True)
        np.testing.assert_allclose(hub.gamma, brute_force.kernel_gamma(prices))
        assert hub.weight.between(
            0, 20 / len(hub) + 1e-12
        ).all() and hub.weight.sum() == pytest.approx(1)
        margins = (
            np.exp(-hub.gamma.max() * brute_force.squared_distances(prices, prices))
            @ hub.weight
        )
        np.testing.assert_allclose(
            hub.score, np.sort(margins)[len(hub) // 20] - margins, atol=1e-12
        )


@parametrize_queries(detectors.svm_score_new_rows)
def test_saved_svm_scores_unseen_bars(dataset, result):
    bars = dataset.frame(inputs_sql.VALID_BARS, "record_id").dropna(subset="quote_date")
    is_train = bars.quote_date < date(2025, 1, 1)
    scored = align_and_verify(result, bars[~is_train], "record_id")
    assert_svm(
        scored.score,
        scored.anomaly,
        bars[is_train][OHLC_COLUMNS].to_numpy(),
        bars[~is_train][OHLC_COLUMNS].to_numpy(),
    )


@parametrize_queries(detectors.nearest_neighbours_approx)
def test_approximate_nearest_neighbours_have_high_recall(dataset, result):
    bars = dataset.frame(inputs_sql.VALID_BARS, "record_id")
    actual = align_and_verify(result, bars, "record_id")
    points = bars[OHLC_COLUMNS].to_numpy()
    neighbour_indices = np.searchsorted(bars.record_id, np.stack(actual.neighbour_ids))
    distances = np.round(
        np.linalg.norm(points[neighbour_indices] - points[:, None], axis=2), 6
    )
    assert (
        neighbour_indices.shape[1] == 20
        and (neighbour_indices != np.arange(len(bars))[:, None]).all()
    )
    assert (
        (np.diff(distances) > 0)
        | ((np.diff(distances) == 0) & (np.diff(neighbour_indices) > 0))
    ).all()
    assert np.array_equal(actual.radius, distances[:, -1])
    assert (distances <= brute_force.neighbours(points)[1][:, -1:]).mean() >= 0.9


def assert_estimated_factors(
    scored: pd.DataFrame, points: np.ndarray, error: float, overlap: float
) -> None:
    exact_scores, cutoff = brute_force.outlier_factors(points)
    assert (np.abs(scored.score / exact_scores - 1) <= error).mean() >= 0.9
    assert scored.anomaly[exact_scores > cutoff].mean() >= overlap
    assert np.array_equal(
        scored.anomaly, scored.score > np.quantile(scored.score, 0.95)
    )


@parametrize_queries(detectors.lof_approx)
def test_approximate_lof_on_bars(dataset, result):
    bars = dataset.frame(inputs_sql.VALID_BARS, "record_id")
    assert_estimated_factors(
        align_and_verify(result, bars, "record_id"),
        bars[OHLC_COLUMNS].to_numpy(),
        error=0.05,
        overlap=0.8,
    )


@parametrize_queries(detectors.lof_wide_features)
def test_approximate_lof_on_high_dimensional_vectors(dataset, result):
    valid_filter = "len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64"
    vectors = dataset.frame(f"SELECT * FROM embeddings WHERE {valid_filter}", "vec_id")
    points = np.stack(vectors.embedding).astype(float)
    assert_estimated_factors(
        align_and_verify(result, vectors, "vec_id"), points, error=0.01, overlap=0.7
    )


def test_approximate_lof_stays_within_tolerance_when_cells_are_pruned(spark, tmp_path):
    rng, n_rows = np.random.default_rng(0), 5000
    vectors = rng.normal(size=(n_rows, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    pq.write_table(
        pa.table({"vec_id": np.arange(n_rows), "embedding": list(vectors)}),
        tmp_path / "embeddings.parquet",
    )
    bars = (
        rng.lognormal(3, 0.4, (n_rows, 1)) * rng.lognormal(0, 0.05, (n_rows, 4))
    ).round(2)
    rows = [
        [n, 1, "2025-01-02", *map(str, bar), datetime(2025, 1, 3)]
        for n, bar in enumerate(bars)
    ]
    write_feed(tmp_path, VOLATILITY, rows)
    cases = [
        (detectors.lof_wide_features, vectors.astype(float), 0.01, 0.7),
        (detectors.lof_approx, bars, 0.05, 0.8),
    ]
    for query, points, error, overlap in cases:
        result = query(spark, str(tmp_path))
        scored = to_sorted_pandas(result, result.columns[0])
        assert_estimated_factors(scored, points, error, overlap)
        assert not np.allclose(
            scored.score, brute_force.outlier_factors(points)[0], rtol=1e-9
        )


@parametrize_queries(detectors.model_drift_report)
def test_drift_report_compares_anomaly_rate_with_contamination(dataset, result):
    months = dataset.frame(inputs_sql.VALID_GAS_MONTHS, *HUB_MONTH_KEY)
    train = months[months.year < 2025]
    test = months[months.year >= 2025]
    lof_scores, cutoff = brute_force.outlier_factors(
        train[PRICE_COLUMNS].to_numpy(), test[PRICE_COLUMNS].to_numpy()
    )
    labels = (
        test.assign(flagged=lof_scores > 1.000000001 * cutoff)
        .groupby(["year", "month"])
        .flagged
    )
    report = to_sorted_pandas(result, "method", "year", "month")
    assert list(report.n_scored) == list(labels.size()) * 3
    assert list(report[report.method == "lof"].n_flagged) == list(labels.sum())
    z_scores = (report.n_flagged - 0.05 * report.n_scored) / np.sqrt(
        0.05 * 0.95 * report.n_scored
    )
    np.testing.assert_allclose(report.deviations, z_scores, atol=1e-12)
    assert np.array_equal(report.drifted, z_scores.abs() > 3)


@parametrize_queries(deliveries.stream_refit_alert_log)
def test_open_alerts_match_final_anomalies(dataset, result):
    events = to_sorted_pandas(result, "delivery")
    months = dataset.frame(inputs_sql.VALID_GAS_MONTHS, *HUB_MONTH_KEY)
    by_alert = events.groupby(["method", *HUB_MONTH_KEY])
    assert np.array_equal(events.event == "raised", by_alert.cumcount() % 2 == 0)
    assert (
        np.array_equal(events.event == "raised", events.score.notna())
        and events.delivery.nunique() == 3
    )
    open_alerts = by_alert.tail(1).query("event == 'raised'")
    points = months[["year", "month", *PRICE_COLUMNS]].to_numpy()
    lof_scores, cutoff = brute_force.outlier_factors(points, points)
    lof_alerts = open_alerts[open_alerts.method == "lof"].sort_values(HUB_MONTH_KEY)
    assert np.array_equal(
        lof_alerts[HUB_MONTH_KEY],
        months[lof_scores > 1.000000001 * cutoff][HUB_MONTH_KEY],
    )


@parametrize_queries(features.contamination_cutoff_approx)
def test_approximate_cutoffs_are_near_95th_percentile(dataset, result):
    valid_sql = f"SELECT DISTINCT record_id, hub_id, price FROM ({inputs_sql.TYPED_GAS}) WHERE isfinite(price)"
    quotes = dataset.frame(valid_sql, "record_id")
    groups = {None: quotes.price, **dict(list(quotes.groupby("hub_id").price))}
    assert result.num_rows == len(groups)
    for row in result.to_pylist():
        scores = groups.pop(row["hub_id"])
        n = row["n_scores"]
        assert n == len(scores) and row["n_flagged"] == (scores > row["cutoff"]).sum()
        assert (scores == row["cutoff"]).any()
        assert (scores < row["cutoff"]).sum() <= 0.951 * n + 1 and (
            scores <= row["cutoff"]
        ).sum() >= 0.949 * n - 1


@parametrize_queries(features.training_sample)
def test_training_samples_are_uniform(dataset, result):
    samples = to_sorted_pandas(result, "record_id").groupby("table_name")
    for feed in MARKET_FEEDS:
        records = dataset.frame(
            f"SELECT DISTINCT record_id, landed_at FROM {feed.dataset}", "record_id"
        )
        sample = samples.get_group(feed.dataset)
        assert (
            len(sample)
            == sample.record_id.nunique()
            == len(sample.merge(records))
            == min(1000, len(records))
        )
        for name in records:
            ecdfs = [
                np.searchsorted(np.sort(df[name]), records[name]) / len(df)
                for df in (sample, records)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.08


ROW_COUNTS_WITHOUT_MODEL = {
    anomalies.hourly_refresh_all_feeds: {"empty": 12, "single": 12},
    anomalies.method_agreement: {"empty": 3, "single": 3},
    anomalies.detection_report: {"single": 3},
    anomalies.detector_request_dispatch: {"single": 1},
    features.contamination_cutoff_approx: {"single": 2},
    features.training_sample: {"single": 4},
    jobs.catalog_publish_job: {"empty": 53, "single": 53},
    jobs.detector_holdout_accuracy: {"empty": 36, "single": 36},
}


@pytest.mark.parametrize(
    ("dataset", "size"),
    [(name, name) for name in MINIMAL_DATASETS],
    indirect=["dataset"],
)
@parametrize_queries(
    *[query for query in all_queries().values() if query not in SQL_BY_QUERY]
)
def test_insufficient_training_data_produces_no_scores(size, query, result):
    assert result.num_rows == ROW_COUNTS_WITHOUT_MODEL.get(query, {}).get(size, 0)
