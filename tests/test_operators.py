"""Tests for the general operators, with thresholds lowered so small inputs exercise the large-data code paths."""

from datetime import datetime, timedelta
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotewatch.operators import quantiles, skew, upsert
from quotewatch.operators.contamination import label_by_contamination
from quotewatch.operators.features import (
    NoFeaturesError,
    summarise_null_policies,
    get_numeric_features,
)
from quotewatch.operators.listings import (
    build_category_history,
    enrich_listings,
    typed_listings,
)
from quotewatch.operators.sampling import add_row_index, sample_rows
from quotewatch.session import no_rows
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.95, 1.0])
def test_quantiles_are_exact_after_multiple_narrowing_passes(
    spark, monkeypatch, fraction
):
    monkeypatch.setattr(quantiles, "SORTED_VALUES", 50)
    rng = np.random.default_rng(3)
    groups = {
        "heavy tail": rng.lognormal(0, 5, 20_000),
        "few values": rng.integers(0, 4, 9_000).astype(float),
        "step at the median": np.repeat([1.0, 2.0], 3_000),
        "constant": np.full(500, -7.0),
        "small": rng.normal(size=7),
        "single": np.array([3.0]),
    }
    names = np.repeat(list(groups), [len(values) for values in groups.values()])
    df = spark.createDataFrame(
        pa.table({"name": names, "x": np.concatenate(list(groups.values()))})
    )
    expected = [
        (name, len(values), float(np.quantile(values, fraction)))
        for name, values in groups.items()
    ]
    assert_same_rows(
        collect_rows(quantiles.exact_quantile(df, "x", fraction, ["name"])), expected
    )


def test_contamination_labels_for_table_too_large_to_sort(spark, nothing_fits):
    labelled_df = label_by_contamination(
        spark.range(2000).selectExpr("double(id div 2) as score"), "score"
    )
    counts_df = labelled_df.groupBy("anomaly", "cutoff").count()
    assert_same_rows(collect_rows(counts_df), [(0, 949.05, 1900), (1, 949.05, 100)])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, nothing_fits, how):
    df = spark.range(3000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 50, 2)) as key", "id % 2 as x"
    )
    lookup_df = spark.range(40).selectExpr("id as key", "-id as y")
    joined_df = skew.join_lookup(df, lookup_df, ["key"], 40, how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(df.join(lookup_df, "key", how))
    )


def test_salting_splits_hot_key_evenly(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) as key", "id")
    lookup_df = spark.range(3).toDF("key")
    df, lookup_df = skew.salt_hot_keys(
        df, lookup_df, ["key"], most_rows=300, dealt_by=F.col("id")
    )
    assert df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 400
    assert_same_rows(
        collect_rows(lookup_df), [*[(0, salt) for salt in range(10)], (1, 0), (2, 0)]
    )


def test_fits_broadcast_respects_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    assert skew.fits_broadcast(spark.range(10).selectExpr("id", "repeat('x', 10)"), 10)
    assert not skew.fits_broadcast(
        spark.range(10).selectExpr("id", "struct(repeat('x', 2000))"), 10
    )
    assert not skew.fits_broadcast(spark.range(1000), 1000)


@pytest.mark.parametrize(
    ("fold", "expected"),
    [
        (
            upsert.aggregate_by_key_sql(["key"], n="max(n)", total="sum(total)"),
            [(1, 2, 12), (2, 1, 20), (None, 2, 45)],
        ),
        (
            upsert.latest_row_sql(["key"], ["n", "total"], ["n"]),
            [(1, 2, 1), (2, 1, 20), (None, 2, 40)],
        ),
        (
            upsert.latest_rows_with_ties_sql(["key"], ["n"]),
            [(1, 2, 1), (1, 2, 1), (2, 1, 20), (None, 2, 40)],
        ),
    ],
)
def test_incremental_merge_matches_full_recompute(spark, fold, expected):
    schema = "key int, n int, total bigint"
    base_df = spark.createDataFrame([(1, 1, 10), (2, 1, 20), (None, 2, 40)], schema)
    updates_df = spark.createDataFrame([(1, 2, 1), (1, 2, 1), (None, 1, 5)], schema)
    for df in (
        base_df.union(updates_df),
        spark.sql(fold, rows=base_df).union(spark.sql(fold, rows=updates_df)),
    ):
        assert_same_rows(collect_rows(spark.sql(fold, rows=df)), expected)


def test_category_periods_for_hot_key_are_merged_across_chunks(spark, many_partitions):
    market_caps = [1e9] * 500 + [3e9, 1e9] * 100 + [2e10] * 290 + [1e9] * 10
    timestamps = [
        datetime(2020, 1, 1) + timedelta(hours=hour) for hour in range(len(market_caps))
    ] + [None]
    listings_df = spark.createDataFrame(
        [("HOT", i, timestamps[i], cap) for i, cap in enumerate(market_caps)],
        "symbol string, record_id bigint, landed_at timestamp_ntz, market_cap double",
    )
    category_by_cap = {1e9: "Small Cap", 3e9: "Mid Cap", 2e10: "Large Cap"}
    expected = []
    for cap, run in groupby(range(len(market_caps)), key=market_caps.__getitem__):
        indices = list(run)
        expected.append(
            (
                "HOT",
                timestamps[indices[0]],
                timestamps[indices[-1] + 1],
                category_by_cap[cap],
                len(indices),
            )
        )
    assert_same_rows(collect_rows(build_category_history(listings_df)), expected)


def test_enriches_listings_without_optional_columns(spark):
    listings_df = typed_listings(spark.createDataFrame([("A",)], "symbol string"))
    assert collect_rows(enrich_listings(listings_df)) == [
        ("A", None, None, None, "Small Cap", False)
    ]
    assert (
        enrich_listings(listings_df, unknown_label="Unknown")
        .first()
        .market_cap_category
        == "Unknown"
    )


def test_recent_ipo_flag_uses_current_year_by_default(spark):
    listings_df = spark.range(-1, 7).selectExpr(
        "1D as market_cap", "year(current_date()) - id as ipo_year"
    )
    assert [row.is_recent_ipo for row in enrich_listings(listings_df).collect()] == [
        False,
        *[True] * 6,
        False,
    ]


def test_sample_is_independent_of_order_duplicates_and_unsampled_rows(spark):
    def get_sampled_ids(input_df) -> list[int]:
        return sorted(
            row.id for row in sample_rows(input_df, ["id"], size=100).collect()
        )

    df = spark.range(5000)
    sampled_ids = get_sampled_ids(df)
    assert len(set(sampled_ids)) == 100
    assert get_sampled_ids(df.repartition(7)) == sampled_ids
    assert (
        get_sampled_ids(df.union(spark.range(200_000).select(F.lit(sampled_ids[0]))))
        == sampled_ids
    )
    assert (
        get_sampled_ids(
            df.filter((F.col("id") % 2 == 0) | F.col("id").isin(sampled_ids))
        )
        == sampled_ids
    )


def test_row_index_is_contiguous_across_uneven_partitions(spark):
    indexed_df = add_row_index(
        spark.range(1000, numPartitions=10).filter("id < 150 or id > 700").toDF("place")
    )
    assert sorted(collect_rows(indexed_df)) == list(
        enumerate([*range(150), *range(701, 1000)])
    )


def test_features_are_selected_by_data_type(spark):
    df = no_rows(
        spark,
        "hub_id int, paid decimal(9, 2), flag boolean, day date, name string, n tinyint, x float",
    )
    assert get_numeric_features(df) == ["paid", "n", "x"]
    with pytest.raises(NoFeaturesError):
        get_numeric_features(df.drop("paid", "n", "x"))


def test_null_policy_summary_counts_dropped_rows_and_imputed_values(spark):
    df = spark.createDataFrame(
        [(1.0, 1), (float("nan"), None), (float("inf"), 2)], "x double, n int"
    )
    assert_same_rows(
        collect_rows(summarise_null_policies(df, ["x", "n"])),
        [("drop", 2, 0), ("mean", 0, 3), ("zero", 0, 3)],
    )
