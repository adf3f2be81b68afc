"""Classifies URLs using allow/block rules and a domain blocklist, without joining or shuffling pages.

Each rule or blocklist entry is encoded as a key, such as ``block example.org/es/``. A URL has one candidate key
per distinct entry shape (kind, host label count and path length). The candidate keys of all URLs form the
universe of a Bloom filter cascade, which gives an exact membership test for each of them.
"""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewatch.functions.names import column
from quotewatch.llm.frames import unused_column_name, text_or_empty
from quotewatch.llm.urls.cascade import FIRST_LEVEL_HASHES, BloomCascade
from quotewatch.session import checkpoint, checkpoint_measured

# Approximate entries per cascade (a few megabytes). Longer lists are sharded across cascades, with one pass each.
CASCADE_ENTRIES = 2_000_000

ALLOW, BLOCK, DOMAIN = "allow", "block", "domain"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    url_column: str = "url",
    cascade_entries: int = CASCADE_ENTRIES,
) -> DataFrame:
    """Classify each URL as allowed or blocked.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    follows it, up to ``?`` or ``#``. A null URL or one without ``://`` has an empty host and path and is allowed.

    Args:
        pages: The rows to classify. Must be deterministic, because they are read more than once.
        rules: ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and all subdomains
            when its path is a prefix of the URL's path. The longest match wins; ties go to block rules, then
            to the lexicographically last rule. A null path is treated as empty. Rules with no host, an unknown
            verdict or a non-empty path that does not start with ``/`` are ignored.
        blocked_domains: A ``domain`` column. These domains and their subdomains are blocked unless a rule matches.
        url_column: Name of the URL column in ``pages``.
        cascade_entries: Target number of entries per cascade. Does not affect the result.

    Returns:
        ``pages`` with ``host``, ``path``, the winning ``rule`` (as host and path), the ``verdict`` and the
        longest matching ``blocked_domain``. The rule and domain are each null when there is no match.
    """
    entries, entry_stats = checkpoint_measured(_entries(rules, blocked_domains))
    shapes = [
        row.asDict()
        for row in entries.select("kind", "n_labels", "n_chars").distinct().collect()
    ]
    url = text_or_empty(url_column)
    matches_column = unused_column_name(pages, "found")
    host = _lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)
    parsed = pages.withColumns(
        {"host": host, "path": path, matches_column: F.array().cast("array<string>")}
    )
    candidates = _candidate_keys(F.col("host"), F.col("path"), shapes)
    universe = parsed.select(F.explode(candidates).alias("key"))

    # Use enough hash functions to keep the first level's false positives below the cascade's entry capacity.
    max_keys = max(pages.count() * len(shapes), 1)
    n_hashes = max(FIRST_LEVEL_HASHES, math.ceil(math.log2(max_keys / cascade_entries)))
    n_cascades = math.ceil(entry_stats["rows"] / cascade_entries)
    with_matches = parsed
    for shard_id in range(n_cascades):

        def is_in_shard(key: Column) -> Column:
            return F.pmod(F.hash(key), F.lit(n_cascades)) == shard_id

        shard_entries, shard_universe = (
            keys.select("key").filter(is_in_shard(F.col("key")))
            for keys in (entries, universe)
        )
        cascade = BloomCascade.build(shard_entries, shard_universe, n_hashes)
        matches = F.filter(
            candidates, lambda key: is_in_shard(key) & cascade.contains(key)
        )
        with_matches = (
            checkpoint(with_matches) if shard_id else with_matches
        ).withColumn(matches_column, F.concat(matches_column, matches))

    rule = _longest_match(F.filter(matches_column, lambda key: ~key.startswith(DOMAIN)))
    domain = _longest_match(
        F.filter(matches_column, lambda key: key.startswith(DOMAIN))
    )
    verdict = F.coalesce(rule["kind"], F.when(domain.isNotNull(), BLOCK), F.lit(ALLOW))
    result_columns = {
        "rule": rule["entry"],
        "verdict": verdict,
        "blocked_domain": domain["entry"],
    }
    return with_matches.withColumns(result_columns).drop(matches_column)


def keep_allowed_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame | None = None,
    url_column: str = "url",
) -> DataFrame:
    """Filter ``pages`` to the rows that ``judge_urls`` allows, preserving the input columns."""
    packed = pages.select(F.struct("*").alias("row"), column(url_column).alias("url"))
    return (
        judge_urls(packed, rules, blocked_domains)
        .filter(F.col("verdict") == ALLOW)
        .select("row.*")
    )


def _entries(rules: DataFrame, blocked_domains: DataFrame | None) -> DataFrame:
    """Return the key and shape of each valid rule and blocked domain."""
    kind = F.col("kind")
    host = _lower(F.col("host"))
    path = text_or_empty("path")
    entries = rules.select(F.lower("verdict").alias("kind"), "host", "path").filter(
        kind.isin(ALLOW, BLOCK)
    )
    if blocked_domains is not None:
        entries = entries.union(
            blocked_domains.select(F.lit(DOMAIN), "domain", F.lit(""))
        )
    return entries.filter(
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    ).select(
        _key(kind, host, path).alias("key"),
        kind,
        _n_labels(host).alias("n_labels"),
        F.length(path).alias("n_chars"),
    )


def _candidate_keys(host: Column, path: Column, shapes: list[dict]) -> Column:
    """Build a lookup key from the URL's host suffix and path prefix for each applicable entry shape."""
    shapes_literal = F.from_json(
        F.lit(json.dumps(shapes)),
        "array<struct<kind: string, n_labels: int, n_chars: int>>",
    )
    applicable_shapes = F.filter(
        shapes_literal, lambda shape: shape["n_chars"] <= F.length(path)
    )

    def build_key(shape: Column) -> Column:
        suffix = F.call_function(
            "substring_index", host, F.lit("."), -shape["n_labels"]
        )
        return _key(shape["kind"], suffix, F.left(path, shape["n_chars"]))

    return F.transform(applicable_shapes, build_key)


def _longest_match(keys: Column) -> Column:
    """Return the ``kind`` and ``entry`` of the longest key, or null if there are none. Block rules win ties."""

    def build_sort_key(key: Column) -> Column:
        entry = F.substr(key, F.instr(key, " ") + 1)
        return F.struct(
            F.length(entry),
            F.substring_index(key, " ", 1).alias("kind"),
            entry.alias("entry"),
        )

    return F.array_max(F.transform(keys, build_sort_key))


def _key(kind: Column, host: Column, path: Column) -> Column:
    return F.concat(kind, F.lit(" "), host, path)


def _n_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _lower(text: Column) -> Column:
    return F.translate(text, UPPER_CASE, UPPER_CASE.lower())
