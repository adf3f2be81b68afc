"""Test the jobs that run all three detectors, and their reports, against brute-force reference implementations."""

from functools import cache
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest

from quotewatch.detectors.settings import PREFIXES
from quotewatch.queries import anomalies, feeds_sql, inputs_sql
from tests import brute_force
from tests.brute_force import assert_forest, assert_lof, assert_svm
from tests.support import (
    align_and_verify,
    assert_same_rows,
    parametrize_queries,
    to_sorted_pandas,
    collect_rows,
)

HUB_MONTH_KEY = ["hub_id", "year", "month"]
MARKET_MONTH_KEY = ["market_id", "year", "month"]
MONTH_FEATURES = ["year", "month", "avg_price", "max_price", "min_price"]
LISTING_FEATURES = ["market_cap", "ipo_year", "market_cap_billions"]
VALID_GOLD_MONTHS = inputs_sql.finite_months_sql(inputs_sql.GOLD_MONTHS)

# Maps each derived table to (SQL for its valid rows, key columns, feature columns).
DERIVED_TABLES = {
    "etl.natural_gas_prices_monthly_agg": (
        inputs_sql.VALID_GAS_MONTHS,
        HUB_MONTH_KEY,
        MONTH_FEATURES,
    ),
    "etl.gold_prices_monthly_agg": (
        VALID_GOLD_MONTHS,
        MARKET_MONTH_KEY,
        MONTH_FEATURES,
    ),
    "etl.vix_monthly_agg": (
        inputs_sql.VALID_VOLATILITY_MONTHS,
        ["index_id", "month"],
        ["total_vix_close"],
    ),
    "etl.nasdaq_listings_enriched": (
        inputs_sql.VALID_LISTINGS,
        ["record_id"],
        LISTING_FEATURES,
    ),
}
QUERY_INPUTS = {
    anomalies.gas_anomaly_job: DERIVED_TABLES["etl.natural_gas_prices_monthly_agg"],
    anomalies.gold_anomaly_job: DERIVED_TABLES["etl.gold_prices_monthly_agg"],
    anomalies.volatility_anomaly_job: DERIVED_TABLES["etl.vix_monthly_agg"],
    anomalies.listings_anomaly_job: DERIVED_TABLES["etl.nasdaq_listings_enriched"],
}


@pytest.fixture(scope="module")
def rows_of_job(spark):
    """Return a cached job runner. Jobs are deterministic, so a report can be checked against a separate run."""
    return cache(
        lambda job, dataset: to_sorted_pandas(
            job(spark, dataset.folder), *QUERY_INPUTS[job][1]
        )
    )


def assert_all_detectors(
    scored: pd.DataFrame, features: list[str], novelty: bool = True, exact: bool = False
) -> None:
    points = scored[features].to_numpy(float)
    assert_forest(scored.forest_score, scored.forest_anomaly, points)
    assert_lof(
        scored.lof_score, scored.lof_anomaly, points, points if novelty else None
    )
    assert_svm(scored.svm_score, scored.svm_anomaly, points, exact=exact)


@parametrize_queries(anomalies.gas_anomaly_job, anomalies.listings_anomaly_job)
def test_jobs_with_one_model_per_method(dataset, query, result):
    valid_sql, key, features = QUERY_INPUTS[query]
    assert_all_detectors(
        align_and_verify(result, dataset.frame(valid_sql, *key), *key), features
    )


@parametrize_queries(anomalies.gold_anomaly_job, anomalies.volatility_anomaly_job)
def test_jobs_with_models_per_series(dataset, query, result):
    valid_sql, key, features = QUERY_INPUTS[query]
    months = (
        dataset.frame(valid_sql, *key)
        .groupby(key[0])
        .filter(lambda series: len(series) > 1)
    )
    for _, series in align_and_verify(result, months, *key).groupby(key[0]):
        assert_all_detectors(series, features, exact=True)


@parametrize_queries(anomalies.detect_during_overwrite)
def test_detection_during_overwrite_reads_previous_snapshot(dataset, result):
    snapshot_sql = inputs_sql.monthly_prices_sql(
        inputs_sql.TYPED_GAS + " WHERE landed_at < TIMESTAMP '2025-12-01'", "hub_id"
    )
    scored = align_and_verify(
        result,
        dataset.frame(inputs_sql.finite_months_sql(snapshot_sql), *HUB_MONTH_KEY),
        *HUB_MONTH_KEY,
    )
    assert set(zip(scored.version_scored, scored.version_now)) == {(1, 2)}
    assert_all_detectors(scored, MONTH_FEATURES)


@parametrize_queries(anomalies.sample_fit_score_all)
def test_models_fit_on_sample_score_all_rows(dataset, result):
    scored = align_and_verify(
        result,
        dataset.frame(inputs_sql.VALID_GAS_MONTHS, *HUB_MONTH_KEY),
        *HUB_MONTH_KEY,
    )
    points = scored[MONTH_FEATURES].to_numpy()
    sample = points[scored.in_sample]
    cutoff = np.quantile(scored.forest_score[scored.in_sample], 0.95)
    assert len(sample) == min(1000, len(points))
    assert_forest(scored.forest_score, scored.forest_anomaly, sample, points, cutoff)
    assert_lof(scored.lof_score, scored.lof_anomaly, sample, points)
    assert_svm(scored.svm_score, scored.svm_anomaly, sample, points, exact=True)


@parametrize_queries(anomalies.detect_with_options)
def test_detection_with_imputed_and_standardised_features(dataset, result):
    companies = dataset.frame(inputs_sql.CURRENT_COMPANIES, "record_id")
    for scaled_col, feature in {"z_cap": "market_cap", "z_year": "ipo_year"}.items():
        finite_values = companies[feature].where(np.isfinite)
        imputed = finite_values.fillna(finite_values.mean())
        companies[scaled_col] = (imputed - imputed.mean()) / imputed.std(ddof=0)
    assert_all_detectors(
        align_and_verify(result, companies, "record_id"),
        ["z_cap", "z_year"],
        novelty=False,
    )


@parametrize_queries(anomalies.method_votes)
def test_consensus_is_majority_vote_of_detector_labels(dataset, result):
    months = dataset.frame(inputs_sql.SCALED_GAS_MONTHS, *HUB_MONTH_KEY)
    scored = align_and_verify(result, months, *HUB_MONTH_KEY)
    points = months.filter(like="z_").to_numpy()
    lof_scores, cutoff = brute_force.outlier_factors(points)
    assert np.array_equal(scored.lof_anomaly, lof_scores > 1.000000001 * cutoff)
    assert_forest(scored.forest_score, scored.forest_anomaly, points)
    assert_svm(scored.svm_score, scored.svm_anomaly, points)
    assert np.array_equal(scored.votes, scored.filter(like="_anomaly").sum(axis=1))
    assert np.array_equal(scored.consensus, scored.votes >= 2)


@parametrize_queries(anomalies.hourly_refresh_all_feeds)
def test_refresh_reports_row_counts_and_locations_for_all_tables(dataset, result):
    def trainable_series_sql(source_sql: str, series_col: str) -> str:
        return f"SELECT * FROM ({source_sql}) QUALIFY count(*) OVER (PARTITION BY {series_col}) > 1"

    sql_by_feed = {
        "gas": ["FROM gas_daily", inputs_sql.GAS_MONTHS, inputs_sql.VALID_GAS_MONTHS],
        "gold": [
            "FROM gold_monthly",
            inputs_sql.GOLD_MONTHS,
            trainable_series_sql(VALID_GOLD_MONTHS, "market_id"),
        ],
        "volatility": [
            "FROM volatility_daily",
            inputs_sql.VOLATILITY_MONTHS,
            trainable_series_sql(inputs_sql.VALID_VOLATILITY_MONTHS, "index_id"),
        ],
        "listings": [
            "FROM stock_listings",
            "FROM stock_listings",
            inputs_sql.VALID_LISTINGS,
        ],
    }
    expected = [
        (feed, stage, len(dataset.sql(statement)))
        for feed, statements in sql_by_feed.items()
        for stage, statement in zip(["raw", "derived", "scored"], statements)
    ]
    assert_same_rows(collect_rows(result.select(["feed", "stage", "n_rows"])), expected)
    table_dirs = {
        Path(urlparse(location).path) for location in result["location"].to_pylist()
    }
    assert len(table_dirs) == 12 and all(
        any(table_dir.glob("*.parquet")) for table_dir in table_dirs
    )


@parametrize_queries(anomalies.detector_request_dispatch)
def test_dispatch_returns_one_response_per_request(dataset, result):
    requests = dataset.sql("FROM detector_requests ORDER BY request_id").fetchall()
    for (request_id, table, detector), response in zip(
        requests, sorted(collect_rows(result)), strict=True
    ):
        table = (table or "").lower()
        method = (detector or "").lower()
        if table not in DERIVED_TABLES or method not in PREFIXES:
            assert response == (
                request_id,
                "unknown_method" if table in DERIVED_TABLES else "missing_table",
                None,
                None,
                None,
            )
            continue
        valid_sql, key, features = DERIVED_TABLES[table]
        points = dataset.frame(valid_sql, *key)[features].to_numpy(float)
        assert response[:4] == (request_id, "ok", method, len(points))
        if method == "lof":
            scores, cutoff = brute_force.outlier_factors(points, points)
            assert response[4] == (scores > 1.000000001 * cutoff).sum()
        else:
            assert len(points) / 40 <= response[4] <= np.ceil(len(points) / 20)


@parametrize_queries(anomalies.detection_report)
def test_report_counts_rows_per_market(dataset, result, rows_of_job):
    scored = rows_of_job(anomalies.gold_anomaly_job, dataset)
    expected = []
    for market, n_rows in (
        dataset.frame(inputs_sql.GOLD_MONTHS, "market_id")
        .groupby("market_id")
        .size()
        .items()
    ):
        group = scored[scored.market_id == market]
        for method, prefix in PREFIXES.items():
            expected.append(
                (
                    market,
                    method,
                    n_rows,
                    len(group),
                    n_rows - len(group),
                    int(group[f"{prefix}_anomaly"].sum()),
                )
            )
    assert_same_rows(collect_rows(result), expected)


@parametrize_queries(anomalies.flagged_rows_export)
def test_export_returns_anomalies_per_method(dataset, result, rows_of_job):
    expected = [
        (
            method,
            row["market_id"],
            *[row[name] for name in MONTH_FEATURES],
            row[f"{prefix}_score"],
        )
        for row in rows_of_job(anomalies.gold_anomaly_job, dataset).to_dict("records")
        for method, prefix in PREFIXES.items()
        if row[f"{prefix}_anomaly"]
    ]
    assert_same_rows(collect_rows(result), expected)


@parametrize_queries(anomalies.method_agreement)
def test_agreement_cross_tabulates_labels(dataset, result, rows_of_job):
    scored = rows_of_job(anomalies.volatility_anomaly_job, dataset)
    expected = []
    for pair in [
        ("isolation_forest", "lof"),
        ("isolation_forest", "ocsvm"),
        ("lof", "ocsvm"),
    ]:
        a, b = (scored[f"{PREFIXES[method]}_anomaly"] == 1 for method in pair)
        counts = [int(mask.sum()) for mask in (a & b, a & ~b, ~a & b, ~a & ~b)]
        expected.append((*pair, len(scored), *counts, counts[0] / sum(counts[:3])))
    assert_same_rows(collect_rows(result), expected)


@parametrize_queries(anomalies.detector_fault_recall)
def test_precision_and_recall_on_decimal_shift_faults(dataset, result, rows_of_job):
    scored = rows_of_job(anomalies.gas_anomaly_job, dataset)
    expected = []
    faulty_months = dataset.sql(
        f"SELECT hub_id, year(quote_date), month(quote_date) FROM ({feeds_sql.DECIMAL_SHIFTS})"
    )
    is_faulty = scored.set_index(HUB_MONTH_KEY).index.isin(faulty_months.fetchall())
    for method, prefix in PREFIXES.items():
        labels = scored[f"{prefix}_anomaly"]
        n_flagged, n_faulty, true_positives = (
            int(labels.sum()),
            int(is_faulty.sum()),
            int(labels[is_faulty].sum()),
        )
        precision_recall = [
            true_positives / total if total else None for total in (n_flagged, n_faulty)
        ]
        expected.append(
            (
                method,
                len(scored),
                n_flagged,
                n_faulty,
                true_positives,
                *precision_recall,
            )
        )
    assert_same_rows(collect_rows(result), expected)


@parametrize_queries(anomalies.top_anomalies)
def test_top_rows_are_ranked_by_score_then_key(dataset, result, rows_of_job):
    scored = rows_of_job(anomalies.listings_anomaly_job, dataset)
    select_list = "record_id, symbol, company_name, market_cap, ipo_year"
    records = dataset.sql(
        f"SELECT {select_list} FROM ({inputs_sql.VALID_LISTINGS}) ORDER BY record_id"
    ).fetchall()
    expected = []
    for method, prefix in PREFIXES.items():
        ranking = sorted(
            zip(records, scored[f"{prefix}_score"]),
            key=lambda pair: -float(f"{pair[1]:.8e}"),
        )
        expected += [
            (method, rank, *record, score)
            for rank, (record, score) in enumerate(ranking[:50], start=1)
        ]
    assert_same_rows(collect_rows(result), expected)


@parametrize_queries(anomalies.anomaly_scatter_bins)
def test_scatter_bins_count_every_scored_row(dataset, result, rows_of_job):
    scored = rows_of_job(anomalies.listings_anomaly_job, dataset)
    binned = pd.DataFrame(
        {
            "n_rows": 1,
            **{
                f"n_{prefix}": scored[f"{prefix}_anomaly"]
                for prefix in PREFIXES.values()
            },
        }
    )
    for axis, values in {"x": scored.market_cap, "y": scored.ipo_year}.items():
        binned[f"{axis}_bin"] = np.minimum(
            40 * (values - values.min()) / np.ptp(values), 39
        ).astype(int)
        binned[f"{axis}_low"] = (
            values.min() + binned[f"{axis}_bin"] * np.ptp(values) / 40
        )
    expected = binned.groupby(
        ["x_bin", "y_bin", "x_low", "y_low"], as_index=False
    ).sum()
    assert_same_rows(collect_rows(result), expected.itertuples(index=False, name=None))
