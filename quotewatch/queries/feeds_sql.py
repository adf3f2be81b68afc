"""DuckDB reference SQL for the expected results of the feed queries."""

from quotewatch.queries.inputs_sql import (
    COMPANY_RECORDS,
    CURRENT_COMPANIES,
    ENRICHED_LISTINGS,
    GAS_MONTHS,
    GOLD_MONTHS,
    TYPED_BARS,
    TYPED_GAS,
    VALID_BARS,
    VALID_GAS_QUOTES,
    VOLATILITY_MONTHS,
    as_date,
    as_number,
    as_whole_number,
    trim_whitespace_sql,
)


def _cast_failures(table: str, column: str) -> str:
    cast_fn = {"quote_date": as_date, "ipo_year": as_whole_number}.get(
        column, as_number
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) FILTER (coalesce(text, '') = '') AS n_missing,
               count(*) FILTER (text <> '' AND typed IS NULL) AS n_unreadable,
               count(*) FILTER (NOT isfinite(typed)) AS n_not_finite, count(*) FILTER (isfinite(typed)) AS n_valid
        FROM (SELECT {trim_whitespace_sql(column)} AS text, {cast_fn(column)} AS typed FROM {table})"""


LISTING_ROWS = f"SELECT * EXCLUDE (summary, landed_at) FROM ({ENRICHED_LISTINGS})"

CLEAN_GAS_ROWS = f"SELECT * EXCLUDE (landed_at) FROM ({TYPED_GAS})"

CLEAN_BARS = f"""
    SELECT *, date_trunc('month', date)::DATE AS "month"
    FROM (SELECT record_id, index_id, {as_date("quote_date")} AS date, vix_high, vix_low,
                 {as_number("vix_close")} AS vix_close
          FROM volatility_daily)"""

CAST_FAILURES = " UNION ALL ".join(
    _cast_failures(table, column)
    for table, columns in {
        "gas_daily": ["quote_date", "price"],
        "gold_monthly": ["quote_date", "price"],
        "volatility_daily": [
            "quote_date",
            "vix_open",
            "vix_high",
            "vix_low",
            "vix_close",
        ],
        "stock_listings": ["market_capitalization", "ipo_year"],
    }.items()
    for column in columns
)

STALE_PRICE_RUNS = f"""
    WITH days AS (
        SELECT * FROM ({TYPED_GAS}) WHERE quote_date IS NOT NULL AND isfinite(price)
        QUALIFY row_number() OVER (
            PARTITION BY hub_id, reporter_id, quote_date ORDER BY landed_at DESC, record_id DESC) = 1),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY hub_id, reporter_id ORDER BY quote_date)
                  - row_number() OVER (PARTITION BY hub_id, reporter_id, price ORDER BY quote_date) AS island
        FROM days)
    SELECT hub_id, reporter_id, min(quote_date) AS first_date, max(quote_date) AS last_date, price, count(*) AS n_days
    FROM islands GROUP BY hub_id, reporter_id, price, island HAVING n_days >= 5"""

DECIMAL_SHIFTS = f"""
    WITH quotes AS (
        SELECT *, median(price) OVER hub_month AS median_price FROM ({VALID_GAS_QUOTES}) WHERE price > 0
        WINDOW hub_month AS (PARTITION BY hub_id, date_trunc('month', quote_date))
        QUALIFY count(*) OVER hub_month >= 5)
    SELECT record_id, hub_id, quote_date, price, median_price, round(log10(price / median_price))::INTEGER AS places
    FROM quotes WHERE places <> 0 AND abs(log10(price / median_price) - places) <= 0.15"""

INVALID_BARS = f"""
    WITH checked AS (
        SELECT index_id, vix_high < vix_low AS swapped,
               greatest(vix_open, vix_close) > greatest(vix_high, vix_low)
                   OR least(vix_open, vix_close) < least(vix_high, vix_low) AS outside,
               least(vix_open, vix_high, vix_low, vix_close) <= 0 AS not_positive
        FROM ({VALID_BARS}))
    SELECT index_id, count(*) AS n_bars, count(*) FILTER (swapped) AS n_swapped,
           count(*) FILTER (outside) AS n_outside_range, count(*) FILTER (not_positive) AS n_not_positive,
           count(*) FILTER (swapped OR outside OR not_positive) AS n_impossible
    FROM checked GROUP BY ALL"""

VOLATILITY_WEEKS = f"""
    SELECT index_id, date_trunc('week', quote_date)::DATE AS week_start,
           count(vix_close) AS n_closes, sum(vix_close) AS total_vix_close
    FROM ({TYPED_BARS}) GROUP BY ALL"""

MONTH_COVERAGE = f"""
    WITH days AS (
        SELECT index_id, quote_date, count(*) AS n FROM ({TYPED_BARS})
        WHERE quote_date IS NOT NULL AND isfinite(vix_close) GROUP BY ALL),
    calendar AS (
        SELECT index_id, unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY))::DATE AS quote_date
        FROM days GROUP BY index_id)
    SELECT index_id, date_trunc('month', quote_date)::DATE AS "month", coalesce(sum(n), 0)::BIGINT AS n_rows,
           count(n)::INTEGER AS n_days, coalesce(sum(n - 1), 0)::BIGINT AS n_extra_rows,
           (count(*) FILTER (n IS NULL AND isodow(quote_date) <= 5))::INTEGER AS n_missing_days
    FROM calendar LEFT JOIN days USING (index_id, quote_date) GROUP BY ALL"""

PRICES_BY_GRAIN = f"""
    SELECT grain, hub_id, date_trunc(grain, quote_date)::DATE AS period_start, count(*) AS n_prices,
           avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price
    FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM ({TYPED_GAS}))
    WHERE quote_date IS NOT NULL AND isfinite(price) GROUP BY ALL"""

DATE_RANGE_MONTHS = f"""
    SELECT year(quote_date)::INTEGER AS "year", month(quote_date)::INTEGER AS "month",
           count(DISTINCT hub_id) AS n_hubs, count(*) AS n_prices,
           avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price
    FROM ({TYPED_GAS}) WHERE isfinite(price) AND quote_date BETWEEN '2021-03-15' AND '2023-09-14' GROUP BY ALL"""

MONTHLY_PANEL = f"""
    WITH levels AS (
        SELECT make_date(year, month, 1) AS first_day, avg_price AS gas FROM ({GAS_MONTHS})
        UNION ALL BY NAME SELECT make_date(year, month, 1) AS first_day, avg_price AS gold FROM ({GOLD_MONTHS})
        UNION ALL BY NAME SELECT month AS first_day, total_vix_close AS volatility FROM ({VOLATILITY_MONTHS}))
    SELECT first_day AS "month", count(gas) AS gas_series, median(gas) AS gas_median,
           count(gold) AS gold_series, median(gold) AS gold_median,
           count(volatility) AS volatility_series, median(volatility) AS volatility_median
    FROM levels WHERE first_day IS NOT NULL AND isfinite(coalesce(gas, gold, volatility)) GROUP BY ALL"""

CATEGORY_SUMMARY = f"""
    SELECT market_cap_category, is_recent_ipo, count(*) AS n_companies,
           count(*) FILTER (isfinite(market_cap) IS NOT TRUE) AS n_without_cap,
           sum(market_cap) FILTER (isfinite(market_cap)) / 1e9 AS total_cap_billions
    FROM ({CURRENT_COMPANIES}) GROUP BY ALL"""

CATEGORY_HISTORY = f"""
    WITH records AS (
        SELECT * FROM ({COMPANY_RECORDS}) WHERE isfinite(market_cap)
        QUALIFY row_number() OVER (PARTITION BY symbol, landed_at ORDER BY record_id DESC) = 1),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY landed_at)
                  - row_number() OVER (PARTITION BY symbol, market_cap_category ORDER BY landed_at) AS island
        FROM records)
    SELECT symbol, min(landed_at) AS valid_from,
           lead(min(landed_at)) OVER (PARTITION BY symbol ORDER BY min(landed_at)) AS valid_to,
           market_cap_category, count(*) AS n_records
    FROM islands GROUP BY symbol, market_cap_category, island"""
