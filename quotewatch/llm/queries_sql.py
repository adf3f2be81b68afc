"""Brute-force DuckDB SQL reference implementations of the corpus queries that need no model."""

import string

from quotewatch.llm.queries import BLOCKED_DOMAINS, URL_RULES


def _lower(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_lower('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_SPACED_WORDS = rf"regexp_extract_all({_lower('text')}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
    WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
    item_windows AS (
        SELECT DISTINCT item_id, width, unnest(list_transform(
            range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS passage
        FROM items WHERE width > 0),
    doc_windows AS (
        SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
            range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS passage
        FROM docs, (SELECT DISTINCT width FROM item_windows)),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
        FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
              FROM doc_windows JOIN item_windows USING (passage))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
           sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
           coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

URL_VERDICTS = f"""
    WITH urls AS (
        SELECT page_id, {_lower("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
               coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages),
    rules (verdict, own_host, own_path) AS (VALUES {", ".join(map(str, URL_RULES))}),
    ruled AS (
        SELECT page_id, own_host || own_path AS "rule", verdict
        FROM urls JOIN rules ON ends_with('.' || host, '.' || own_host) AND starts_with(path, own_path)
        QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(own_host || own_path) DESC) = 1),
    blocked AS (
        SELECT page_id, site AS blocked_domain
        FROM urls JOIN (SELECT unnest({list(BLOCKED_DOMAINS)}) AS site) ON ends_with('.' || host, '.' || site))
    SELECT page_id, host, path, "rule", coalesce(verdict, if(blocked_domain IS NULL, 'allow', 'block')) AS verdict,
           blocked_domain
    FROM urls LEFT JOIN ruled USING (page_id) LEFT JOIN blocked USING (page_id)"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE docs AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
    sets AS MATERIALIZED (
        SELECT doc_id, list_distinct(list_transform(
            range(1, if(len(words) = 0, 1, greatest(len(words) - 1, 2))),
            lambda i: array_to_string(words[i:i + 2], ' '))) AS shingles
        FROM docs),
    members AS MATERIALIZED (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
    reached (doc_id, origin) AS (
        SELECT doc_id, doc_id FROM sets UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
    FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""
