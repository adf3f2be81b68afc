"""DuckDB reference SQL for the reports that depend only on the local outlier factor and are therefore deterministic."""

from quotewatch.queries.detectors_sql import MONTH_FEATURES, local_outlier_factors
from quotewatch.queries.inputs_sql import (
    TYPED_GAS,
    TYPED_GOLD,
    VALID_GAS_MONTHS,
    VALID_VOLATILITY_MONTHS,
    finite_months_sql,
    monthly_prices_sql,
)


def _gold_scores(prices_sql: str) -> str:
    monthly_sql = finite_months_sql(monthly_prices_sql(prices_sql, "market_id"))
    return local_outlier_factors(
        monthly_sql,
        "market_id, year, month",
        MONTH_FEATURES,
        series="market_id",
        as_new=True,
    )


GAS_MONTH_SCORES = local_outlier_factors(
    VALID_GAS_MONTHS, "hub_id, year, month", MONTH_FEATURES, as_new=True
)
GOLD_MONTH_SCORES = _gold_scores(TYPED_GOLD)
VOLATILITY_MONTH_SCORES = local_outlier_factors(
    VALID_VOLATILITY_MONTHS,
    "index_id, month NULLS FIRST",
    ["total_vix_close"],
    series="index_id",
    as_new=True,
)

QUOTES_WITH_MONTH_SCORES = f"""
    SELECT record_id, q.hub_id, quote_date, price, score AS month_score, anomaly AS month_anomaly
    FROM ({TYPED_GAS}) q LEFT JOIN ({GAS_MONTH_SCORES}) m
    ON q.hub_id = m.hub_id AND year(quote_date) = m.year AND month(quote_date) = m.month"""

ANOMALY_CALENDAR = f"""
    WITH labels AS (
        SELECT make_date(year, month, 1) AS first_day, anomaly AS gas FROM ({GAS_MONTH_SCORES})
        UNION ALL BY NAME SELECT make_date(year, month, 1) AS first_day, anomaly AS gold FROM ({GOLD_MONTH_SCORES})
        UNION ALL BY NAME SELECT month AS first_day, anomaly AS volatility FROM ({VOLATILITY_MONTH_SCORES}))
    SELECT first_day AS "month", count(gas) AS gas_scored, count(*) FILTER (gas = 1) AS gas_flagged,
           count(gold) AS gold_scored, count(*) FILTER (gold = 1) AS gold_flagged,
           count(volatility) AS volatility_scored, count(*) FILTER (volatility = 1) AS volatility_flagged,
           avg(coalesce(gas, gold, volatility)) AS flagged_share
    FROM labels WHERE first_day IS NOT NULL GROUP BY ALL"""

MERGED_GOLD_ALERTS = f"""
    SELECT market_id, year, month,
           CASE WHEN earlier.anomaly = 1 AND later.anomaly = 1 THEN 'kept' WHEN later.anomaly = 1 THEN 'new'
                ELSE 'cleared' END AS status,
           earlier.score AS old_score, later.score AS new_score
    FROM ({_gold_scores(TYPED_GOLD + " WHERE landed_at < TIMESTAMP '2025-07-01'")}) earlier
    FULL JOIN ({GOLD_MONTH_SCORES}) later USING (market_id, year, month)
    WHERE earlier.anomaly = 1 OR later.anomaly = 1"""

GOLD_EPISODES = f"""
    WITH flagged AS (
        SELECT market_id, make_date(year, month, 1) AS first_day, score,
               12 * year + month - lag(12 * year + month) OVER (PARTITION BY market_id ORDER BY year, month) AS pause
        FROM ({GOLD_MONTH_SCORES}) WHERE anomaly = 1),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1) OVER (PARTITION BY market_id ORDER BY first_day) AS episode FROM flagged)
    SELECT market_id, min(first_day) AS first_month, max(first_day) AS last_month, count(*) AS n_months,
           max(score) AS peak_score
    FROM numbered GROUP BY market_id, episode"""
