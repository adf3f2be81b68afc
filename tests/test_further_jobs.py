"""Tests for publishing, holdout accuracy, price moves and saved detectors against SQL and brute-force references."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from quotewatch.plans.publishing import Destination, publish_feeds
from quotewatch.plans.runs import JobError
from quotewatch.queries import feeds_sql, inputs_sql, jobs, jobs_sql
from quotewatch.queries.detectors_sql import MONTH_FEATURES, local_outlier_factors
from quotewatch.sources.catalog import get_table_location
from tests.brute_force import assert_forest, assert_lof, assert_svm
from tests.support import (
    align_and_verify,
    assert_same_rows,
    parametrize_queries,
    to_sorted_pandas,
    collect_rows,
)


@parametrize_queries(jobs.gas_price_move_job)
def test_price_moves_are_scored_by_single_isolation_forest(dataset, result):
    scored = align_and_verify(
        result,
        dataset.frame(jobs_sql.PRICE_MOVES, "hub_id", "quote_date"),
        "hub_id",
        "quote_date",
    )
    assert_forest(
        scored.score,
        scored.anomaly,
        scored[["move", "from_recent", "from_market"]].to_numpy(),
    )


@parametrize_queries(jobs.saved_sample_detector_job)
def test_preprocessing_and_models_are_fitted_on_sample_only(dataset, result):
    columns = "record_id, market_cap, ipo_year::DOUBLE AS ipo_year, landed_at"
    records = dataset.frame(
        f"SELECT DISTINCT {columns} FROM ({inputs_sql.ENRICHED_LISTINGS})", "record_id"
    )
    scored = align_and_verify(result, records, "record_id")
    in_train_period = records.landed_at < datetime(2025, 1, 1)
    assert (
        scored.in_sample.sum()
        == (scored.in_sample & in_train_period).sum()
        == min(1000, in_train_period.sum())
    )

    features = records[["market_cap", "ipo_year"]].replace([np.inf, -np.inf], np.nan)
    imputed = features.fillna(features[scored.in_sample].mean())
    points = scored[["z_cap", "z_year"]].to_numpy()
    expected = (imputed - imputed[scored.in_sample].mean()) / imputed[
        scored.in_sample
    ].std(ddof=0)
    np.testing.assert_allclose(points, expected, atol=1e-9)
    assert np.array_equal(scored.n_filled, features.isna().sum(axis=1))
    sample = points[scored.in_sample]
    cutoff = np.quantile(scored.forest_score[scored.in_sample], 0.95)
    assert_forest(scored.forest_score, scored.forest_anomaly, sample, points, cutoff)
    assert_lof(scored.lof_score, scored.lof_anomaly, sample, points)
    assert_svm(scored.svm_score, scored.svm_anomaly, sample, points, exact=True)


@parametrize_queries(jobs.detector_holdout_accuracy)
def test_holdout_counts_match_sql_and_highest_f1_is_selected(dataset, result):
    metrics = to_sorted_pandas(result, "feed", "contamination_pct", "method")
    expected = dataset.frame(
        jobs_sql.HELD_OUT_OUTLIER_COUNTS, "feed", "contamination_pct"
    )
    assert len(metrics) == 36 and expected.n_hits.any()
    assert np.array_equal(metrics[metrics.method == "lof"][list(expected)], expected)
    np.testing.assert_allclose(
        metrics.f1, 2 * metrics.n_hits / (metrics.n_flagged + metrics.n_known)
    )
    for _, feed_metrics in metrics.groupby("feed"):
        assert feed_metrics.n_scored.nunique() == feed_metrics.n_known.nunique() == 1
        assert list(feed_metrics.index[feed_metrics.chosen]) == [
            feed_metrics.f1.fillna(-1).idxmax()
        ]


def test_publishing_is_all_or_nothing(spark, warehouse, awkward):
    destination = Destination("spark_catalog", "test", "live", "orc")
    table_name = "spark_catalog.test.gas_prices"
    spark.sql("CREATE SCHEMA test")
    spark.range(3).write.saveAsTable("test.bystander")
    one_week = awkward.sql(feeds_sql.VOLATILITY_WEEKS).limit(1).to_arrow_table()
    spark.createDataFrame(one_week).write.saveAsTable("test.vix_weekly")
    first, second = (
        publish_feeds(warehouse, awkward.folder, destination, "LOF", 2026).toArrow()
        for _ in range(2)
    )
    assert_same_rows(collect_rows(first), collect_rows(second))

    lof_sql = local_outlier_factors(
        inputs_sql.VALID_GAS_MONTHS, "hub_id, year, month", MONTH_FEATURES, as_new=True
    )
    reference_queries = {
        "test.gas_prices": inputs_sql.GAS_MONTHS,
        "test.vix_weekly": feeds_sql.VOLATILITY_WEEKS,
        "test.nasdaq_history": feeds_sql.LISTING_ROWS,
        "live.gas_anomalies": f"SELECT hub_id, {', '.join(MONTH_FEATURES)}, score, 1 FROM ({lof_sql}) WHERE anomaly",
    }
    for table, query in reference_queries.items():
        assert_same_rows(
            collect_rows(spark.table(f"spark_catalog.{table}")),
            awkward.sql(query).fetchall(),
        )
    stats = awkward.sql(
        f"SELECT count(*), count(*) - count(year), max(year) FROM ({inputs_sql.GAS_MONTHS})"
    )
    assert (table_name, "year", 2, "int", "orc", *stats.fetchall()[0]) in collect_rows(
        first
    )
    assert len(first["table_name"].unique()) == 8 and first[
        "format"
    ].unique().to_pylist() == ["orc"]

    location = get_table_location(spark, table_name)
    spark.sql("ALTER TABLE live.vix_anomalies ADD COLUMN note string")
    error_cases = {
        "no catalog": {"catalog": "elsewhere"},
        "not available": {"format": "nonsense"},
        "not a valid name": {"anomaly_schema": "a;b"},
        "would change": {},
    }
    for message, overrides in error_cases.items():
        with pytest.raises(JobError, match=message):
            publish_feeds(warehouse, awkward.folder, replace(destination, **overrides))
    assert (
        get_table_location(spark, table_name) == location
        and spark.table("test.bystander").count() == 3
    )
