"""Physical plan checks for the relational queries: no Python UDFs, few shuffles and pruned scans."""

import re

import pytest

from quotewatch.operators import upsert
from quotewatch.plans.loads import GAS_LOAD
from quotewatch.queries import feeds
from quotewatch.sources.feeds import GAS
from tests.support import get_physical_plan

EXPECTED_SHUFFLE_COUNTS = {
    feeds.price_raw_clean: 0,
    feeds.volatility_daily_clean: 0,
    feeds.price_multi_grain: 2,
    feeds.volatility_month_coverage: 2,
    feeds.listing_category_summary: 2,
    feeds.stuck_price_runs: 2,
}


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLE_COUNTS, ids=lambda query: query.__name__
)
def test_relational_queries_stay_in_the_jvm(spark, awkward, query):
    plan = get_physical_plan(query(spark, awkward.folder))
    assert not re.search("Python|Arrow|Join", plan)
    assert (
        plan.count("Exchange ") == EXPECTED_SHUFFLE_COUNTS[query]
        and plan.count("FileScan") == 1
    )


def test_monthly_prices_prune_columns_and_partially_aggregate_before_single_shuffle(
    spark, awkward
):
    plan = get_physical_plan(GAS_LOAD.derived(GAS.read(spark, awkward.folder)))
    assert "ReadSchema: struct<hub_id:bigint,quote_date:string,price:string>" in plan
    assert "partial_avg" in plan and plan.count("Exchange ") == 1


def test_date_range_uses_partition_pruning_and_predicate_pushdown(spark, awkward):
    plan = get_physical_plan(feeds.price_date_range_monthly(spark, awkward.folder))
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2021", plan)
    assert "GreaterThanOrEqual(quote_date,2021-03-15)" in plan


def test_small_upsert_does_not_scan_existing_rows_and_merge_on_read_shuffles_once(
    spark, warehouse, monkeypatch
):
    df = spark.range(100).selectExpr("id", "1 as n")
    merge_sql = upsert.latest_row_sql(["id"], ["n"], order=["n"])
    with monkeypatch.context() as patch:
        patch.setattr(
            warehouse,
            "_read_folders",
            lambda *_: pytest.fail("Saved rows were opened."),
        )
        warehouse.merge("test.current", df, merge_sql, "bulk")
        warehouse.merge("test.current", df.limit(1), merge_sql, "small")
    plan = get_physical_plan(spark.table("test.current").filter("id = 7"))
    assert "EqualTo(id,7)" in plan and plan.count("Exchange hashpartitioning") == 1
