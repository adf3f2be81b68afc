"""DuckDB SQL for the typed feeds and derived tables, shared by the other reference queries.

The queries favour readability over performance and are only run by tests on small datasets.
"""


def trim_whitespace_sql(text: str) -> str:
    """Return an expression that trims leading and trailing ASCII whitespace from ``text``."""
    return rf"regexp_replace({text}, '^[\s\v]+|[\s\v]+$', '', 'g')"


def as_date(text: str) -> str:
    """Return an expression that parses ``text`` as a date, yielding null if invalid."""
    text = trim_whitespace_sql(text)
    return rf"""try_cast(CASE
        WHEN {text} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({text}, '\d{{4}}') THEN {text} || '-1-1'
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d?') THEN {text} || '-1'
        ELSE regexp_extract({text}, '^(\d{{4}}-\d\d?-\d\d?)($|[ T])', 1) END AS DATE)"""


def as_number(text: str) -> str:
    """Return an expression that parses ``text`` as a double, yielding null if invalid."""
    pattern = r"(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|[+-]?inf(inity)?"
    return f"CASE WHEN regexp_full_match({trim_whitespace_sql(text)}, '{pattern}') THEN try_cast({trim_whitespace_sql(text)} AS DOUBLE) END"


def as_whole_number(text: str) -> str:
    """Return an expression that parses ``text`` as a 32-bit integer, yielding null if invalid."""
    return rf"try_cast(regexp_extract({trim_whitespace_sql(text)}, '^([+-]?\d+)(\.\d*)?$', 1) AS INTEGER)"


def monthly_prices_sql(prices_sql: str, by: str) -> str:
    """Return a query that aggregates the typed prices in ``prices_sql`` by month and the ``by`` columns."""
    return f"""
        SELECT {by}, year(quote_date)::INTEGER AS "year", month(quote_date)::INTEGER AS "month",
               avg(price) AS avg_price, max(price) AS max_price, min(price) AS min_price
        FROM ({prices_sql}) GROUP BY ALL"""


def finite_months_sql(monthly_sql: str) -> str:
    """Return a query that filters ``monthly_sql`` to rows whose five features are all finite."""
    return f"""
        SELECT * FROM ({monthly_sql})
        WHERE year IS NOT NULL AND isfinite(avg_price) AND isfinite(max_price) AND isfinite(min_price)"""


def enriched_listings_sql(listings_sql: str) -> str:
    """Return a query that casts and enriches the rows of ``listings_sql`` as of 2026."""
    return f"""
        SELECT *, market_cap / 1e9 AS market_cap_billions,
               CASE WHEN market_cap >= 1e10 THEN 'Large Cap' WHEN market_cap >= 2e9 THEN 'Mid Cap'
                    ELSE 'Small Cap' END AS market_cap_category,
               coalesce(ipo_year BETWEEN 2021 AND 2026, false) AS is_recent_ipo
        FROM (SELECT * EXCLUDE (market_capitalization, ipo_year),
                     {as_number("market_capitalization")} AS market_cap, {as_whole_number("ipo_year")} AS ipo_year
              FROM ({listings_sql}))"""


def z_score(feature: str) -> str:
    """Return an expression that standardises ``feature`` over all rows, aliased as ``z_<feature>``."""
    return f"""CASE WHEN stddev_pop({feature}) OVER () < 1e-9 THEN 0
        ELSE ({feature} - avg({feature}) OVER ()) / stddev_pop({feature}) OVER () END AS z_{feature}"""


TYPED_PRICE_COLUMNS = (
    f"* REPLACE ({as_date('quote_date')} AS quote_date, {as_number('price')} AS price)"
)
TYPED_GAS = f"SELECT {TYPED_PRICE_COLUMNS} FROM gas_daily"
TYPED_GOLD = f"SELECT {TYPED_PRICE_COLUMNS} FROM gold_monthly"
TYPED_BARS = f"""
    SELECT * REPLACE ({as_date("quote_date")} AS quote_date,
        {as_number("vix_open")} AS vix_open, {as_number("vix_high")} AS vix_high,
        {as_number("vix_low")} AS vix_low, {as_number("vix_close")} AS vix_close)
    FROM volatility_daily"""

GAS_MONTHS = monthly_prices_sql(TYPED_GAS, "hub_id")
GOLD_MONTHS = monthly_prices_sql(TYPED_GOLD, "market_id")
VOLATILITY_MONTHS = f"""
    SELECT index_id, date_trunc('month', quote_date)::DATE AS "month", sum(vix_close) AS total_vix_close
    FROM ({TYPED_BARS}) GROUP BY ALL"""
ENRICHED_LISTINGS = enriched_listings_sql("SELECT * FROM stock_listings")

COMPANY_RECORDS = f"""
    SELECT * REPLACE (
        translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS symbol)
    FROM ({ENRICHED_LISTINGS}) WHERE trim(symbol, ' ') <> ''"""
CURRENT_COMPANIES = f"""
    SELECT * FROM ({COMPANY_RECORDS})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY landed_at DESC, record_id DESC) = 1"""

VALID_GAS_MONTHS = finite_months_sql(GAS_MONTHS)
SCALED_GAS_MONTHS = f"""
    SELECT hub_id, year, month, {", ".join(map(z_score, ["year", "month", "avg_price", "max_price", "min_price"]))}
    FROM ({VALID_GAS_MONTHS})"""
VALID_VOLATILITY_MONTHS = (
    f"SELECT * FROM ({VOLATILITY_MONTHS}) WHERE isfinite(total_vix_close)"
)
VALID_GAS_QUOTES = f"""
    SELECT DISTINCT record_id, hub_id, quote_date, price, quote_date - DATE '1970-01-01' AS day_number
    FROM ({TYPED_GAS}) WHERE quote_date IS NOT NULL AND isfinite(price)"""
VALID_BARS = f"""
    SELECT DISTINCT * FROM ({TYPED_BARS})
    WHERE isfinite(vix_open) AND isfinite(vix_high) AND isfinite(vix_low) AND isfinite(vix_close)"""
VALID_LISTINGS = f"""
    SELECT DISTINCT record_id, symbol, company_name, market_cap, ipo_year, market_cap_billions, landed_at
    FROM ({ENRICHED_LISTINGS}) WHERE isfinite(market_cap) AND ipo_year IS NOT NULL"""
