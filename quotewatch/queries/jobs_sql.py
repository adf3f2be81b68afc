"""DuckDB reference SQL for the deterministic results of the downstream jobs."""

from quotewatch.queries.deliveries_sql import CURRENT_GAS_QUOTES
from quotewatch.queries.detectors_sql import MONTH_FEATURES, local_outlier_factors
from quotewatch.queries.inputs_sql import (
    GOLD_MONTHS,
    TYPED_BARS,
    TYPED_GAS,
    TYPED_GOLD,
    VALID_GAS_MONTHS,
    VALID_LISTINGS,
    VALID_VOLATILITY_MONTHS,
    VOLATILITY_MONTHS,
    finite_months_sql,
)

PRICE_MOVES = f"""
    WITH days AS (
        SELECT hub_id, quote_date, median(price) AS price
        FROM ({CURRENT_GAS_QUOTES}) WHERE isfinite(price) GROUP BY ALL),
    moves AS (
        SELECT *, price - lag(price) OVER history AS change,
               price - avg(price) OVER (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS distance
        FROM days WINDOW history AS (PARTITION BY hub_id ORDER BY quote_date) QUALIFY row_number() OVER history > 20)
    SELECT hub_id, quote_date, price, round(change, 6) AS "move", round(distance, 6) AS from_recent,
           round(change - median(change) OVER (PARTITION BY quote_date), 6) AS from_market
    FROM moves"""


def _index_anomaly_labels_sql(monthly_sql: str) -> str:
    lof_sql = local_outlier_factors(
        monthly_sql,
        "index_id, month NULLS FIRST",
        ["total_vix_close"],
        "index_id",
        as_new=True,
    )
    return f"SELECT index_id, month, score, anomaly FROM ({lof_sql})"


REPAIRED_VOLATILITY_MONTHS = f"""
    WITH closes AS MATERIALIZED (
        SELECT index_id, quote_date, vix_close FROM ({TYPED_BARS}) WHERE isodow(quote_date) < 6 AND isfinite(vix_close)
        QUALIFY row_number() OVER (PARTITION BY index_id, quote_date ORDER BY landed_at DESC, record_id DESC) = 1),
    calendar AS (
        SELECT index_id, unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY))::DATE AS "day"
        FROM closes GROUP BY index_id),
    repaired AS MATERIALIZED (
        SELECT d.index_id, date_trunc('month', "day")::DATE AS month, count(*)::INTEGER AS n_days,
               count_if("day" > quote_date)::INTEGER AS n_filled, sum(vix_close) AS total_vix_close
        FROM calendar d ASOF JOIN closes c ON d.index_id = c.index_id AND "day" >= quote_date
        WHERE isodow("day") < 6 GROUP BY ALL)
    SELECT index_id, month, n_days, n_filled, repaired.total_vix_close AS repaired_total, now.score, now.anomaly,
           loaded.total_vix_close AS loaded_total, was.anomaly AS loaded_anomaly
    FROM repaired
    LEFT JOIN ({_index_anomaly_labels_sql("FROM repaired")}) now USING (index_id, month)
    LEFT JOIN ({VOLATILITY_MONTHS}) loaded USING (index_id, month)
    LEFT JOIN ({_index_anomaly_labels_sql(VALID_VOLATILITY_MONTHS)}) was USING (index_id, month)"""


def _held_out_outlier_counts_sql(
    feed: str,
    rows_sql: str,
    records_sql: str,
    key: list[str],
    features: list[str],
    series_expr: str,
) -> str:
    incidents_sql = f"SELECT {feed}_record_id FROM incident_reports WHERE finding IN ('fault', 'shock')"
    labelled_sql = f"""
        SELECT r.*, held_out, known FROM ({rows_sql}) r JOIN (
            SELECT {", ".join(key)}, min(record_id) % 5 = 0 AS held_out,
                   bool_or((record_id IN ({incidents_sql})) IS TRUE) AS known
            FROM ({records_sql}) GROUP BY ALL) t ON {" AND ".join(f"r.{k} IS NOT DISTINCT FROM t.{k}" for k in key)}"""
    order_by = ", ".join(f"{name} NULLS FIRST" for name in key)
    train_scores_sql, novelty_scores_sql = (
        local_outlier_factors(
            labelled_sql, order_by, features, series_expr, "NOT held_out", as_new
        )
        for as_new in (False, True)
    )
    return f"""
        SELECT '{feed}' AS feed, pct AS contamination_pct, count(*) AS n_scored, count(*) FILTER (known) AS n_known,
               count(*) FILTER (score > 1.000000001 * bar) AS n_flagged,
               count(*) FILTER (known AND score > 1.000000001 * bar) AS n_hits
        FROM ({novelty_scores_sql}) JOIN (
            SELECT series, unnest([1, 5, 10]) AS pct, unnest(quantile_cont(score, [0.99, 0.95, 0.9])) AS bar
            FROM ({train_scores_sql}) GROUP BY series) USING (series)
        WHERE held_out GROUP BY pct"""


def _with_year_month_sql(prices_sql: str) -> str:
    return f"SELECT *, year(quote_date) AS year, month(quote_date) AS month FROM ({prices_sql})"


HELD_OUT_OUTLIER_COUNTS = " UNION ALL ".join(
    _held_out_outlier_counts_sql(*args)
    for args in [
        (
            "gas",
            VALID_GAS_MONTHS,
            _with_year_month_sql(TYPED_GAS),
            ["hub_id", "year", "month"],
            MONTH_FEATURES,
            "0",
        ),
        (
            "gold",
            finite_months_sql(GOLD_MONTHS),
            _with_year_month_sql(TYPED_GOLD),
            ["market_id", "year", "month"],
            MONTH_FEATURES,
            "market_id",
        ),
        (
            "volatility",
            VALID_VOLATILITY_MONTHS,
            f"SELECT *, date_trunc('month', quote_date)::DATE AS month FROM ({TYPED_BARS})",
            ["index_id", "month"],
            ["total_vix_close"],
            "index_id",
        ),
        (
            "listings",
            VALID_LISTINGS,
            "FROM stock_listings",
            ["record_id"],
            ["market_cap", "ipo_year", "market_cap_billions"],
            "0",
        ),
    ]
)
