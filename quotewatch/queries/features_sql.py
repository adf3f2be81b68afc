"""DuckDB reference SQL for the expected results of the feature queries."""

from quotewatch.queries.inputs_sql import (
    ENRICHED_LISTINGS,
    GAS_MONTHS,
    GOLD_MONTHS,
    TYPED_GAS,
    VALID_GAS_MONTHS,
    VOLATILITY_MONTHS,
)

FEATURE_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, '{feature}' AS feature, {position} AS "position", count(*) AS n_rows, count(v) AS n_finite,
           min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_pop(v) AS std_value
    FROM (SELECT if(isfinite({feature}::DOUBLE), {feature}::DOUBLE, NULL) AS v FROM ({table_sql}))"""
    for feed, table_sql, features in [
        ("gas", GAS_MONTHS, ["year", "month", "avg_price", "max_price", "min_price"]),
        ("gold", GOLD_MONTHS, ["year", "month", "avg_price", "max_price", "min_price"]),
        ("volatility", VOLATILITY_MONTHS, ["total_vix_close"]),
        (
            "listings",
            ENRICHED_LISTINGS,
            ["market_cap", "ipo_year", "market_cap_billions"],
        ),
    ]
    for position, feature in enumerate(features, start=1)
)

FEATURES_BY_NULL_POLICY = f"""
    WITH records AS (
        SELECT DISTINCT record_id, if(isfinite(market_cap), market_cap, NULL) AS cap, ipo_year::DOUBLE AS listed
        FROM ({ENRICHED_LISTINGS})),
    counted AS (SELECT *, (cap IS NULL)::INTEGER + (listed IS NULL)::INTEGER AS n_filled FROM records)
    SELECT 'drop' AS "policy", record_id, cap AS market_cap, listed AS ipo_year, n_filled
    FROM counted WHERE n_filled = 0
    UNION ALL
    SELECT 'mean', record_id, coalesce(cap, avg(cap) OVER (), 0), coalesce(listed, avg(listed) OVER (), 0), n_filled
    FROM counted
    UNION ALL
    SELECT 'zero', record_id, coalesce(cap, 0), coalesce(listed, 0), n_filled FROM counted"""

KERNEL_WIDTHS = f"""
    SELECT hub_id, count(*) // 5 AS n_rows, var_pop(entry) AS entry_variance,
           if(var_pop(entry) < 1e-12, 1, 1 / (5 * var_pop(entry))) AS gamma
    FROM (SELECT hub_id, unnest([year, month, avg_price, max_price, min_price]) AS entry FROM ({VALID_GAS_MONTHS}))
    GROUP BY ROLLUP (hub_id) HAVING count(*) > 0"""

CONTAMINATION_LABELS = f"""
    WITH scores AS (SELECT DISTINCT record_id, price AS score FROM ({TYPED_GAS}) WHERE isfinite(price))
    SELECT *, (score > cutoff)::INTEGER AS anomaly
    FROM (SELECT *, (SELECT quantile_cont(score, 0.95) FROM scores) AS cutoff FROM scores)"""
