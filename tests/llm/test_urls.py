"""Tests that the Bloom filter cascade is exact on its key universe and classifies URLs without joins or Python UDFs."""

from random import Random

import pytest
from pyspark.sql import functions as F

from quotewatch.llm.queries import URL_RULES
from quotewatch.llm.urls import judge_urls
from quotewatch.llm.urls.cascade import BloomCascade
from tests.llm import brute_force
from tests.llm.support import collect_ordered, create_indexed_df
from tests.support import get_physical_plan

RULE_SCHEMA = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?/es/",
    "HTTP://WWW.Example.ORG/en/1#x",
    "http://notexample.org/es/",
    "http://example.org/ES/",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "a?b=http://com/de/x\ny?z",
    "http://a.com/x?u=http://example.org/es/",
    "http://İÉ.com/fr/é",
    "http://spam.com/fr/",
    "http://www.spam.com/en/",
    "http://" + "a." * 20_000 + "org/" + "b" * 100_000,
]


def test_edge_case_urls_match_brute_force(spark):
    invalid_rules = [
        (None, "net", "/"),
        ("ban", "org", "/es/"),
        ("block", None, "/"),
        ("block", "or", "g/"),
    ]
    rules_df = spark.createDataFrame(
        [*URL_RULES, *URL_RULES, *invalid_rules], RULE_SCHEMA
    )
    domains_df = spark.createDataFrame([("Spam.com",), (None,)], "domain string")
    result_df = judge_urls(
        create_indexed_df(spark, EDGE_CASE_URLS, "url"), rules_df, domains_df
    )
    expected = [
        brute_force.classify_url(url, URL_RULES, ["spam.com"]) for url in EDGE_CASE_URLS
    ]
    assert collect_ordered(result_df, "host", "path", "rule", "verdict") == expected
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Join", "Python", "Arrow", "Broadcast")
    )


@pytest.mark.parametrize("cascade_entries", [10_000, 150])
def test_large_rule_set_with_ties_matches_brute_force(spark, cascade_entries):
    rng = Random(0)

    def generate_host() -> str:
        return ".".join(rng.choices("abcde", k=rng.randint(2, 4)))

    def generate_path() -> str:
        return "/" + "".join(rng.choices("xyz/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(400)
    ]
    urls = [f"https://{generate_host()}{generate_path()}" for _ in range(2000)]
    pages_df = create_indexed_df(spark, urls, "url")
    rules_df = spark.createDataFrame(rules, RULE_SCHEMA)
    actual = collect_ordered(
        judge_urls(pages_df, rules_df, cascade_entries=cascade_entries),
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == [brute_force.classify_url(url, rules, []) for url in urls]


def test_later_cascade_levels_correct_all_first_level_false_positives(spark):
    universe_df = spark.range(20_000).selectExpr("string(id) as key")
    key = F.col("key")
    cascade = BloomCascade.build(
        universe_df.filter("key like '%7'"), universe_df, first_hashes=1, later_hashes=2
    )
    assert (
        len(cascade.levels) > 4
        and universe_df.filter(cascade.levels[0].may_hold(key)).count() > 6000
    )
    assert universe_df.filter(cascade.contains(key) != key.endswith("7")).isEmpty()


def test_allows_all_urls_without_rules(spark):
    result_df = judge_urls(
        create_indexed_df(spark, ["http://a.org/", None], "url"),
        spark.createDataFrame([], RULE_SCHEMA),
    )
    assert collect_ordered(result_df, "rule", "verdict") == [(None, "allow")] * 2
