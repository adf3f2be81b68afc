"""DuckDB reference SQL for the final table contents after all deliveries, regardless of batch boundaries."""

from quotewatch.queries.detectors_sql import (
    TRAINING_PERIOD_FILTER,
    local_outlier_factors,
)
from quotewatch.queries.inputs_sql import (
    CURRENT_COMPANIES,
    TYPED_BARS,
    TYPED_GAS,
    VALID_BARS,
)

BAR_FEATURES = ["vix_open", "vix_high", "vix_low", "vix_close"]

CURRENT_GAS_QUOTES = f"""
    SELECT hub_id, reporter_id, quote_date, record_id, price, count(DISTINCT record_id) OVER quote AS n_versions
    FROM ({TYPED_GAS}) WHERE quote_date IS NOT NULL
    WINDOW quote AS (PARTITION BY hub_id, reporter_id, quote_date)
    QUALIFY row_number() OVER (quote ORDER BY landed_at DESC, record_id DESC) = 1"""

REFRESHED_GAS_MONTHS = f"""
    SELECT hub_id, year(quote_date)::INTEGER AS "year", month(quote_date)::INTEGER AS "month",
           avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price,
           CASE WHEN min(landed_at) >= TIMESTAMP '2025-12-01' THEN 'inserted'
                WHEN max(landed_at) >= TIMESTAMP '2025-12-01' THEN 'recomputed' ELSE 'untouched' END AS "action"
    FROM ({TYPED_GAS}) GROUP BY ALL"""

COUNTED_GAS_MONTHS = f"""
    SELECT hub_id, year(quote_date)::INTEGER AS "year", month(quote_date)::INTEGER AS "month", count(*) AS n_rows,
           avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price
    FROM ({TYPED_GAS}) GROUP BY ALL"""

DEDUPLICATED_VOLATILITY_WEEKS = f"""
    SELECT index_id, date_trunc('week', quote_date)::DATE AS week_start, count(*) AS n_closes,
           sum(vix_close) AS total_vix_close, count(*) FILTER (landed_at::DATE - quote_date > 7) AS n_late
    FROM (SELECT DISTINCT * FROM ({TYPED_BARS})) WHERE quote_date IS NOT NULL AND isfinite(vix_close) GROUP BY ALL"""

CURRENT_LISTINGS = f"""
    SELECT symbol, record_id, company_name, market_cap, ipo_year,
           market_cap_billions, market_cap_category, is_recent_ipo
    FROM ({CURRENT_COMPANIES})"""

LATER_BAR_SCORES_PER_INDEX = f"""
    SELECT record_id, bars.index_id, score, cutoff, anomaly
    FROM (SELECT * FROM ({VALID_BARS}) WHERE NOT {TRAINING_PERIOD_FILTER}) bars
    LEFT JOIN ({local_outlier_factors(VALID_BARS, "record_id", BAR_FEATURES, "index_id", TRAINING_PERIOD_FILTER, as_new=True)})
    USING (record_id)"""
