"""Tests that refit stages that hold all their rows in memory scale their task count with the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch import session
from quotewatch.detectors.lof import LofModel
from quotewatch.operators import skew


def rows_per_task(df: DataFrame) -> list[int]:
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return list(map(partition_ids.count, set(partition_ids)))


def test_score_join_has_bounded_partition_size(spark, monkeypatch):
    monkeypatch.setattr(session, "HELD_TASK_ROWS", 100)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    model = LofModel(
        None,
        fitted_scores=spark.range(2000).selectExpr(
            "7 * id as row_id", "14 * id as lof_score"
        ),
    )
    scored_df = model.score_fitted(
        spark.range(2000).selectExpr("7 * id as row_id"), 2000
    )
    assert scored_df.filter("lof_score = 2 * row_id").count() == 2000
    assert max(rows_per_task(scored_df)) < 150
