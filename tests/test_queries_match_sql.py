"""Compare each query that has an exact expected result with an independent DuckDB SQL implementation."""

import pytest

from quotewatch.queries import (
    anomalies,
    anomalies_sql,
    deliveries,
    deliveries_sql,
    detectors,
    detectors_sql,
    downloads,
    downloads_sql,
    features,
    features_sql,
    feeds,
    feeds_sql,
    inputs_sql,
    jobs,
    jobs_sql,
)
from tests.support import (
    DATASETS,
    MINIMAL_DATASETS,
    assert_same_rows,
    parametrize_queries,
    collect_rows,
)

SQL_BY_QUERY = {
    feeds.gas_price_etl: inputs_sql.GAS_MONTHS,
    feeds.gold_price_etl: inputs_sql.GOLD_MONTHS,
    feeds.volatility_etl: inputs_sql.VOLATILITY_MONTHS,
    feeds.listings_etl: feeds_sql.LISTING_ROWS,
    feeds.price_raw_clean: feeds_sql.CLEAN_GAS_ROWS,
    feeds.volatility_daily_clean: feeds_sql.CLEAN_BARS,
    feeds.cast_failure_report: feeds_sql.CAST_FAILURES,
    feeds.stuck_price_runs: feeds_sql.STALE_PRICE_RUNS,
    feeds.slipped_decimal_quotes: feeds_sql.DECIMAL_SHIFTS,
    feeds.bar_consistency_report: feeds_sql.INVALID_BARS,
    feeds.volatility_weekly: feeds_sql.VOLATILITY_WEEKS,
    feeds.volatility_month_coverage: feeds_sql.MONTH_COVERAGE,
    feeds.price_multi_grain: feeds_sql.PRICES_BY_GRAIN,
    feeds.price_date_range_monthly: feeds_sql.DATE_RANGE_MONTHS,
    feeds.cross_feed_monthly_panel: feeds_sql.MONTHLY_PANEL,
    feeds.listing_category_summary: feeds_sql.CATEGORY_SUMMARY,
    feeds.listing_category_history: feeds_sql.CATEGORY_HISTORY,
    downloads.download_validation: downloads_sql.FILE_STATUSES,
    downloads.csv_malformed_quarantine: downloads_sql.MALFORMED_LINES,
    downloads.csv_schema_inference: downloads_sql.INFERRED_SCHEMAS,
    downloads.series_csv_ingest: downloads_sql.SERIES_ROWS,
    downloads.listings_csv_optional_columns: downloads_sql.LISTING_ROWS,
    downloads.latest_download_monthly_prices: downloads_sql.LATEST_MONTHLY_PRICES,
    downloads.overwrite_schema_guard: downloads_sql.OVERWRITE_ACTIONS,
    downloads.download_revision_diff: downloads_sql.REVISIONS,
    features.numeric_feature_profile: features_sql.FEATURE_PROFILES,
    features.feature_null_policies: features_sql.FEATURES_BY_NULL_POLICY,
    features.feature_zscores: inputs_sql.SCALED_GAS_MONTHS,
    features.kernel_gamma_scale: features_sql.KERNEL_WIDTHS,
    features.contamination_labels_exact: features_sql.CONTAMINATION_LABELS,
    detectors.nearest_neighbours_exact: detectors_sql.NEAREST_HUB_MONTHS,
    detectors.lof_classic: detectors_sql.HUB_MONTH_LOF_SCORES,
    detectors.lof_novelty_self_scores: detectors_sql.VOLATILITY_NOVELTY_SCORES,
    detectors.lof_score_new_rows: detectors_sql.LATER_LISTING_SCORES,
    detectors.lof_per_series: detectors_sql.QUOTE_LOF_SCORES_PER_HUB,
    detectors.lof_parameter_sweep: detectors_sql.FLAGGED_BY_PARAMETERS,
    detectors.anomaly_explanations: detectors_sql.FEATURE_DEVIATIONS_FROM_PEERS,
    anomalies.anomaly_join_back: anomalies_sql.QUOTES_WITH_MONTH_SCORES,
    anomalies.cross_feed_anomaly_calendar: anomalies_sql.ANOMALY_CALENDAR,
    anomalies.anomaly_table_merge: anomalies_sql.MERGED_GOLD_ALERTS,
    anomalies.anomaly_episodes: anomalies_sql.GOLD_EPISODES,
    deliveries.gas_corrections_upsert: deliveries_sql.CURRENT_GAS_QUOTES,
    deliveries.gas_monthly_incremental_refresh: deliveries_sql.REFRESHED_GAS_MONTHS,
    deliveries.stream_gas_monthly_refresh: deliveries_sql.COUNTED_GAS_MONTHS,
    deliveries.stream_download_ingest: downloads_sql.LATEST_SERIES_ROWS,
    deliveries.stream_volatility_weekly_dedup: deliveries_sql.DEDUPLICATED_VOLATILITY_WEEKS,
    deliveries.stream_listings_upsert: deliveries_sql.CURRENT_LISTINGS,
    deliveries.stream_score_lof_per_series: deliveries_sql.LATER_BAR_SCORES_PER_INDEX,
    jobs.volatility_repair_job: jobs_sql.REPAIRED_VOLATILITY_MONTHS,
}


@pytest.mark.parametrize("dataset", [*DATASETS, *MINIMAL_DATASETS], indirect=True)
@parametrize_queries(*SQL_BY_QUERY)
def test_query_matches_sql(dataset, query, result):
    expected = dataset.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert [(field.name, field.type) for field in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_rows(result), collect_rows(expected))
