"""Tests that stale price detection scales its partition count with the row count."""

from datetime import date

from quotewatch import session
from quotewatch.operators.defects import find_stale_price_runs
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def test_no_sort_before_first_shuffle_and_partitions_scale_with_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "HELD_TASK_ROWS", 50)
    prices_df = spark.range(0, 1000, 1, 4).selectExpr(
        "id as record_id",
        "id % 50 as hub_id",
        "date_add(date '2024-01-01', int(id div 50 % 10)) as quote_date",
        "double(if(id < 500, id, 3)) as price",
        "timestamp_ntz '2024-02-01' as landed_at",
    )
    runs_df = find_stale_price_runs(prices_df, ["hub_id"])
    assert "Sort" not in get_physical_plan(runs_df).rsplit("Exchange ", 1)[1]
    assert runs_df.rdd.getNumPartitions() == 20
    assert_same_rows(
        collect_rows(runs_df),
        [(hub, date(2024, 1, 1), date(2024, 1, 10), 3.0, 10) for hub in range(50)],
    )
