"""Brute-force DuckDB reference SQL for the nearest neighbour and local outlier factor (LOF) queries."""

from collections.abc import Sequence

from quotewatch.queries.inputs_sql import (
    SCALED_GAS_MONTHS,
    VALID_GAS_MONTHS,
    VALID_GAS_QUOTES,
    VALID_LISTINGS,
    VALID_VOLATILITY_MONTHS,
)

MONTH_FEATURES = ["year", "month", "avg_price", "max_price", "min_price"]
SCALED_FEATURES = [f"z_{name}" for name in MONTH_FEATURES]
TRAINING_PERIOD_FILTER = "landed_at < TIMESTAMP '2025-01-01'"


def _distance(features: Sequence[str]) -> str:
    return f"round(sqrt({' + '.join(f'(a.{x}::DOUBLE - b.{x}) * (a.{x}::DOUBLE - b.{x})' for x in features)}), 6)"


def local_outlier_factors(
    source_sql: str,
    order_by: str,
    features: Sequence[str],
    series: str = "0",
    fitted: str = "true",
    as_new: bool = False,
    neighbours: int = 20,
) -> str:
    """Build a LOF query that adds ``is_fitted``, ``radius``, ``score``, ``cutoff`` and ``anomaly`` to the source rows.

    Series without a model are dropped. ``order_by`` breaks ties and determines the row number in ``id``;
    ``peers`` lists the neighbour IDs. With ``as_new`` (novelty mode), every row is scored against the
    training rows, so a training row can be its own neighbour.
    """

    def build_knn_sql(condition: str) -> str:
        return f"""
            SELECT id, unnest(min({{'distance': distance, 'other': other}}, {neighbours})[:n - 1], recursive := true)
            FROM (SELECT a.id, a.n, b.id AS other, {_distance(features)} AS distance
                  FROM points a JOIN points b USING (series) WHERE b.is_fitted AND {condition})
            GROUP BY id, n"""

    def build_scores_sql(edges_sql: str) -> str:
        return f"""
            SELECT e.id, max(distance) AS radius, list(other) AS peers,
                   avg(density) * (1e-10 + avg(greatest(distance, d.radius))) AS score
            FROM {edges_sql} e JOIN densities d ON d.id = e.other GROUP BY e.id"""

    return f"""
        WITH points AS MATERIALIZED (
            SELECT *, {series} AS series, {fitted} AS is_fitted, row_number() OVER (ORDER BY {order_by}) AS id,
                   count(*) FILTER ({fitted}) OVER (PARTITION BY {series}) AS n
            FROM ({source_sql})),
        others AS MATERIALIZED ({build_knn_sql("a.is_fitted AND a.id <> b.id")}),
        radii AS (SELECT id, max(distance) AS radius FROM others GROUP BY id),
        densities AS (
            SELECT e.id, max(distance) AS radius, 1 / (1e-10 + avg(greatest(distance, r.radius))) AS density
            FROM others e JOIN radii r ON r.id = e.other GROUP BY e.id),
        classic AS ({build_scores_sql("others")}),
        cutoffs AS (
            SELECT series, quantile_cont(score, 0.95) AS cutoff FROM classic JOIN points USING (id) GROUP BY ALL),
        scores AS ({build_scores_sql(f"({build_knn_sql('true')})") if as_new else "SELECT * FROM classic"})
        SELECT *, (score > 1.000000001 * cutoff)::INTEGER AS anomaly
        FROM points JOIN scores USING (id) JOIN cutoffs USING (series)"""


def _scaled_month_lof_scores(neighbours: int) -> str:
    return local_outlier_factors(
        SCALED_GAS_MONTHS, "hub_id, year, month", SCALED_FEATURES, neighbours=neighbours
    )


NEAREST_HUB_MONTHS = f"""
    WITH points AS MATERIALIZED ({VALID_GAS_MONTHS}),
    pairs AS (
        SELECT a.hub_id, a.year, a.month, b.hub_id AS neighbour_hub_id, b.year AS neighbour_year,
               b.month AS neighbour_month, {_distance(MONTH_FEATURES)} AS distance
        FROM points a JOIN points b ON a.hub_id <> b.hub_id OR a.year <> b.year OR a.month <> b.month)
    SELECT hub_id, year, month,
           row_number() OVER (PARTITION BY hub_id, year, month
                              ORDER BY distance, neighbour_hub_id, neighbour_year, neighbour_month)::INTEGER AS "rank",
           neighbour_hub_id, neighbour_year, neighbour_month, distance
    FROM pairs QUALIFY "rank" <= 20"""

HUB_MONTH_LOF_SCORES = f"SELECT hub_id, year, month, radius, score, cutoff, anomaly FROM ({_scaled_month_lof_scores(20)})"

VOLATILITY_LOF_SCORES = local_outlier_factors(
    VALID_VOLATILITY_MONTHS,
    "index_id, month NULLS FIRST",
    ["total_vix_close"],
    as_new=True,
)
VOLATILITY_NOVELTY_SCORES = f"""
    SELECT index_id, month, total_vix_close, score, cutoff, anomaly FROM ({VOLATILITY_LOF_SCORES})"""

LISTING_FEATURES = ["market_cap", "ipo_year", "market_cap_billions"]

LATER_LISTING_SCORES = f"""
    SELECT record_id, market_cap, ipo_year, score, cutoff, anomaly
    FROM ({local_outlier_factors(VALID_LISTINGS, "record_id", LISTING_FEATURES, fitted=TRAINING_PERIOD_FILTER, as_new=True)})
    WHERE NOT is_fitted"""

QUOTE_LOF_SCORES_PER_HUB = f"""
    SELECT record_id, hub_id, quote_date, price, score, anomaly
    FROM ({local_outlier_factors(VALID_GAS_QUOTES, "record_id", ["day_number", "price"], series="hub_id")})"""

LOF_SCORES_BY_NEIGHBOURS = " UNION ALL ".join(
    f"SELECT {k} AS n_neighbours, id, score FROM ({_scaled_month_lof_scores(k)})"
    for k in (10, 20, 40)
)
FLAGGED_BY_PARAMETERS = f"""
    WITH factors AS MATERIALIZED ({LOF_SCORES_BY_NEIGHBOURS}),
    levels AS (
        SELECT n_neighbours, unnest([1, 5, 10]) AS contamination_pct,
               unnest(quantile_cont(score, [0.99, 0.95, 0.9])) AS cutoff
        FROM factors GROUP BY n_neighbours),
    trials AS (SELECT *, score > 1.000000001 * cutoff AS flagged FROM factors JOIN levels USING (n_neighbours)),
    baseline AS (SELECT id, flagged AS usually FROM trials WHERE n_neighbours = 20 AND contamination_pct = 5)
    SELECT n_neighbours, contamination_pct, cutoff,
           count(*) FILTER (flagged) AS n_flagged, count(*) FILTER (flagged AND usually) AS n_shared
    FROM trials JOIN baseline USING (id) GROUP BY ALL"""

FEATURE_DEVIATIONS_FROM_PEERS = f"""
    WITH entries AS MATERIALIZED (
        SELECT *, unnest({SCALED_FEATURES}) AS feature, unnest([{", ".join(SCALED_FEATURES)}]) AS x
        FROM ({_scaled_month_lof_scores(20)})),
    compared AS (
        SELECT a.id, a.hub_id, a.year, a.month, a.score, a.feature, a.x AS "value", avg(b.x) AS peer_value,
               sum((a.x - b.x) ^ 2) AS apart
        FROM (SELECT *, unnest(peers) AS peer FROM entries WHERE anomaly = 1) a
        JOIN entries b ON b.id = a.peer AND b.feature = a.feature GROUP BY ALL)
    SELECT * EXCLUDE (id, apart), apart / nullif(sum(apart) OVER (PARTITION BY id), 0) AS "share" FROM compared"""
