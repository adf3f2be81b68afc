"""DuckDB reference SQL for the expected results of the download queries."""

from quotewatch.queries.inputs_sql import (
    as_date,
    as_number,
    enriched_listings_sql,
    monthly_prices_sql,
    trim_whitespace_sql,
)

CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _fields(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line}, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all({line} || ',', '{CSV_FIELD_PATTERN},', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) END"""


def _field(name: str) -> str:
    return f"nullif(fields[list_position(header, {name})], '')"


PARSED_FILES_CTE = rf"""
    WITH bodies AS (SELECT *, regexp_replace(csv_text, '^\x{{FEFF}}', '') AS body FROM landed_files),
    split AS (SELECT *, regexp_split_to_array(body, '\r?\n') AS all_lines FROM bodies),
    headed AS (
        SELECT *, list_transform({_fields("all_lines[1]")},
                                 lambda h: regexp_replace(lower({trim_whitespace_sql("h")}), ' +', '_', 'g')) AS header,
               CASE WHEN feed IN ('gas', 'gold') THEN ['date', 'price'] WHEN feed = 'listings' THEN ['symbol']
                    WHEN feed = 'volatility' THEN ['date', 'vix_close'] END AS required
        FROM split),
    screened AS MATERIALIZED (
        SELECT file_id, feed, series_id, fetched_at, header, all_lines,
               CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
                    WHEN required IS NULL THEN 'unknown_feed'
                    WHEN coalesce({trim_whitespace_sql("body")}, '') = '' THEN 'empty'
                    WHEN list_has_all(header, required) IS NOT TRUE THEN 'missing_column' END AS refusal
        FROM headed),
    data_lines AS MATERIALIZED (
        SELECT *, {_fields("line_text")} AS fields
        FROM (SELECT file_id, feed, series_id, header, unnest(all_lines) AS line_text,
                     generate_subscripts(all_lines, 1)::INTEGER AS line_no
              FROM screened WHERE refusal IS NULL)
        WHERE line_no > 1 AND line_text <> ''),
    good_lines AS (SELECT * FROM data_lines WHERE len(fields) = len(header)),
    accepted AS (
        SELECT file_id, feed, series_id, fetched_at, header, n_good
        FROM screened JOIN (SELECT file_id, count(*) AS n_good FROM good_lines GROUP BY ALL) USING (file_id)),
    newest AS (
        SELECT file_id FROM accepted
        QUALIFY row_number() OVER (PARTITION BY feed, series_id ORDER BY fetched_at DESC, file_id DESC) = 1),
    series_rows AS (
        SELECT file_id, line_no, feed, series_id, {as_date("date_text")} AS quote_date,
               {as_number("value_text")} AS "value"
        FROM (SELECT *, {_field("'date'")} AS date_text,
                     {_field("if(feed = 'volatility', 'vix_close', 'price')")} AS value_text
              FROM good_lines WHERE feed <> 'listings'))"""

FILE_STATUSES = f"""{PARSED_FILES_CTE}
    SELECT file_id, s.feed, coalesce(refusal, if(n_good > 0, 'ok', 'no_rows')) AS status,
           if(refusal IS NULL, coalesce(n, 0), NULL) AS n_lines,
           if(refusal IS NULL, coalesce(n, 0) - coalesce(n_good, 0), NULL) AS n_malformed
    FROM screened s LEFT JOIN accepted USING (file_id)
    LEFT JOIN (SELECT file_id, count(*) AS n FROM data_lines GROUP BY ALL) USING (file_id)"""

MALFORMED_LINES = f"""{PARSED_FILES_CTE}
    SELECT file_id, line_no, feed,
           CASE WHEN fields IS NULL THEN 'bad_quotes' WHEN len(fields) < len(header) THEN 'too_few_fields'
                ELSE 'too_many_fields' END AS reason, line_text
    FROM data_lines WHERE len(fields) IS DISTINCT FROM len(header)"""

INFERRED_SCHEMAS = rf"""{PARSED_FILES_CTE},
    cells AS (
        SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS "position", unnest(header) AS column_name,
               unnest(fields) AS field
        FROM good_lines),
    cell_values AS (SELECT *, nullif({trim_whitespace_sql("field")}, '') AS v FROM cells)
    SELECT file_id, "position", column_name,
           CASE WHEN count(v) = 0 THEN 'string'
                WHEN count(try_cast(regexp_extract(v, '^[+-]?\d+$') AS INTEGER)) = count(v) THEN 'int'
                WHEN count(try_cast(regexp_extract(v, '^[+-]?\d+$') AS BIGINT)) = count(v) THEN 'bigint'
                WHEN count({as_number("v")}) = count(v) THEN 'double'
                WHEN count({as_date("v")}) = count(v) THEN 'date' ELSE 'string' END AS inferred_type,
           count(v) AS n_values
    FROM cell_values GROUP BY file_id, "position", column_name"""

SERIES_ROWS = f"{PARSED_FILES_CTE} SELECT * FROM series_rows"

LATEST_SERIES_ROWS = f"""{PARSED_FILES_CTE}
    SELECT feed, series_id, line_no, file_id, quote_date, "value" FROM series_rows JOIN newest USING (file_id)"""

LISTING_ROWS = enriched_listings_sql(f"""{PARSED_FILES_CTE}
    SELECT file_id, line_no, {_field("'symbol'")} AS symbol, {_field("'company_name'")} AS company_name,
           {_field("'market_capitalization'")} AS market_capitalization, {_field("'ipo_year'")} AS ipo_year
    FROM good_lines WHERE feed = 'listings'""")

LATEST_PRICES = f"""SELECT *, "value" AS price FROM ({LATEST_SERIES_ROWS}) WHERE feed IN ('gas', 'gold')"""

LATEST_MONTHLY_PRICES = f"""
    SELECT feed, series_id, year, month, file_id, avg_price, max_price, min_price
    FROM ({monthly_prices_sql(LATEST_PRICES, "feed, series_id, file_id")})"""

OVERWRITE_ACTIONS = f"""{PARSED_FILES_CTE},
    compared AS (
        SELECT *, row_number() OVER so_far AS turn, first_value(header) OVER so_far AS fixed FROM accepted
        WINDOW so_far AS (PARTITION BY feed, series_id ORDER BY fetched_at, file_id)),
    judged AS (SELECT *, list_has_all(header, fixed) AND list_has_all(fixed, header) AS fits FROM compared)
    SELECT file_id, feed, series_id,
           CASE WHEN turn = 1 THEN 'created' WHEN fits THEN 'overwritten' ELSE 'refused' END AS "action",
           coalesce(array_to_string(list_sort(list_distinct([c FOR c IN header IF c NOT IN fixed])), ','), '')
               AS added_columns,
           coalesce(array_to_string(list_sort(list_distinct([c FOR c IN fixed IF c NOT IN header])), ','), '')
               AS missing_columns,
           arg_max(n_good, turn) FILTER (fits) OVER (PARTITION BY feed, series_id ORDER BY turn) AS saved_rows
    FROM judged"""

REVISIONS = f"""{PARSED_FILES_CTE},
    pairs AS (
        SELECT file_id,
               lag(file_id) OVER (PARTITION BY feed, series_id ORDER BY fetched_at, file_id) AS previous_file_id
        FROM accepted QUALIFY previous_file_id IS NOT NULL),
    contents AS (
        SELECT file_id AS origin, quote_date, if(isfinite("value"), "value", NULL) AS v FROM series_rows
        WHERE quote_date IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, quote_date)),
    earlier AS (SELECT * FROM pairs JOIN contents ON origin = previous_file_id),
    later AS (SELECT * FROM pairs JOIN contents ON origin = file_id)
    SELECT file_id, quote_date, previous_file_id,
           CASE WHEN earlier.origin IS NULL THEN 'added' WHEN later.origin IS NULL THEN 'removed'
                ELSE 'revised' END AS change,
           earlier.v AS old_value, later.v AS new_value
    FROM earlier FULL JOIN later USING (file_id, quote_date, previous_file_id)
    WHERE earlier.origin IS NULL OR later.origin IS NULL OR earlier.v IS DISTINCT FROM later.v"""
