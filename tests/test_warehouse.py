"""Tests for warehouse tables: atomic writes, schema enforcement and SQL access."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from quotewatch.operators import upsert
from quotewatch.plans.loads import GAS_LOAD
from quotewatch.queries.feeds import gas_price_etl
from quotewatch.sources.catalog import Entry, MissingTableError, get_table_location
from quotewatch.sources.files import CommitLog, ConcurrentWriteError
from quotewatch.sources.warehouse import SchemaChangeError, Warehouse
from tests.support import assert_same_rows, collect_rows

TABLE = "test.numbers"


def assert_table_contents(warehouse: Warehouse, expected: list[tuple]) -> None:
    """Assert that this warehouse, a new Warehouse instance and the Spark catalog all return the expected rows."""
    saved_df = warehouse.read(TABLE)
    assert_same_rows(collect_rows(saved_df), expected)
    assert_same_rows(
        collect_rows(Warehouse(warehouse.spark, warehouse.root).read(TABLE)), expected
    )
    assert_same_rows(
        collect_rows(warehouse.spark.table(TABLE).select(saved_df.columns)), expected
    )


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, warehouse):
    original_df = warehouse.overwrite(TABLE, spark.range(2))
    original_location = warehouse.location(TABLE)
    warehouse.overwrite(TABLE, original_df.selectExpr("id + 10 as id"))
    assert_same_rows(collect_rows(original_df), [(0,), (1,)])
    assert_table_contents(warehouse, [(10,), (11,)])
    assert warehouse.superseded_folders(TABLE) == [original_location]
    assert get_table_location(spark, TABLE) == warehouse.location(TABLE)
    assert Path(urlparse(warehouse.location(TABLE)).path).is_dir()


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.overwrite(TABLE, spark.range(1))
    with pytest.raises(SparkRuntimeException):
        warehouse.overwrite(
            TABLE,
            spark.range(8).selectExpr("if(id < 7, id, raise_error('lost')) as id"),
        )
    assert_table_contents(warehouse, [(0,)])


@pytest.mark.parametrize(
    "columns", [["int(id) as id"], ["id", "1 as more"], ["id as renamed"]]
)
def test_schema_change_is_rejected_unless_allowed(spark, warehouse, columns):
    warehouse.overwrite(TABLE, spark.range(1))
    changed_df = spark.range(5, 6).selectExpr(*columns)
    with pytest.raises(SchemaChangeError):
        warehouse.overwrite(TABLE, changed_df)
    assert_table_contents(warehouse, [(0,)])
    warehouse.overwrite(TABLE, changed_df, allow_schema_change=True)
    assert_table_contents(warehouse, collect_rows(changed_df))


def test_replace_partitions_changes_only_affected_partitions(spark, warehouse):
    def create_df(*rows):
        return spark.createDataFrame(rows, "part string, n int")

    warehouse.overwrite(
        TABLE, create_df(("a/b=c's", 1), (None, 2), ("007", 3), ("gone", 4)), ["part"]
    )
    warehouse.replace_partitions(
        TABLE, create_df((None, 5)), ["part"], emptied=["part=gone"]
    )
    assert_table_contents(warehouse, [("a/b=c's", 1), (None, 5), ("007", 3)])
    assert_same_rows(
        collect_rows(spark.read.parquet(warehouse.location(TABLE))), [(1,), (5,), (3,)]
    )


def test_partitioned_overwrite_is_atomic_for_sql_readers(spark, warehouse):
    def overwrite(n_writes: int) -> None:
        for _ in range(n_writes):
            warehouse.overwrite(
                TABLE, spark.range(6).selectExpr("id", "id % 3 as part"), ["part"]
            )

    overwrite(1)
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(overwrite, 6)
        while not write_future.done():
            assert spark.table(TABLE).count() == 6
    write_future.result()
    assert sum(not table.isTemporary for table in spark.catalog.listTables("test")) == 3


def test_small_merges_do_not_rewrite_base_data(spark, warehouse, monkeypatch):
    monkeypatch.setattr(upsert, "MOST_LAYERS", 3)
    merge_sql = upsert.aggregate_by_key_sql(["id"], n="sum(n)")
    for batch_id, n_rows in enumerate([50_000, 20, 20, 20, 20, 20]):
        warehouse.merge(
            TABLE,
            spark.range(n_rows).selectExpr("id", "1 as n"),
            merge_sql,
            f"d{batch_id}",
        )
        assert warehouse.read_delivery(TABLE, f"d{batch_id}").count() == n_rows
        assert len(warehouse.version(TABLE).folders) <= 3
    assert_table_contents(warehouse, [(i, 6 if i < 20 else 1) for i in range(50_000)])


def test_superseded_folders_exclude_retained_versions(spark, warehouse):
    folders = [
        warehouse.overwrite(TABLE, spark.range(1)) and warehouse.location(TABLE)
        for _ in range(3)
    ]
    assert [warehouse.superseded_folders(TABLE, keep) for keep in (1, 2, 9)] == [
        folders[:2],
        folders[:1],
        [],
    ]


def test_ad_hoc_run_preserves_catalog_entries_of_persistent_warehouse(
    spark, warehouse, awkward, datasets
):
    gas_price_etl(spark, datasets("single").folder)
    assert spark.table(GAS_LOAD.raw_table).count() == 3
    GAS_LOAD.run(warehouse, awkward.folder)
    assert gas_price_etl(spark, datasets("single").folder).count() == 1
    assert spark.table(GAS_LOAD.raw_table).count() == len(awkward.sql("FROM gas_daily"))


def test_append_is_idempotent_per_delivery(spark, warehouse):
    for label, n_rows in [("001", 1), ("empty", 0), ("later", 2), ("001", 1)]:
        warehouse.append(TABLE, spark.range(n_rows), label)
    assert_table_contents(warehouse, [(0, "001"), (0, "later"), (1, "later")])
    assert collect_rows(warehouse.read_delivery(TABLE, "001")) == [(0,)]
    with pytest.raises(ValueError, match="label"):
        warehouse.append(TABLE, spark.range(1), "../elsewhere")


def test_tables_can_be_registered_in_new_catalog(spark, warehouse):
    warehouse.overwrite(TABLE, spark.sql("SELECT date '1500-02-28' AS day"))
    spark.sql("DROP SCHEMA test CASCADE")
    warehouse.register_all()
    assert_table_contents(warehouse, [(date(1500, 2, 28),)])


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_catalog_entry_with_missing_files_is_replaced(spark, warehouse, partition_by):
    df = spark.range(1).selectExpr("id", "'a' as part")
    Entry(spark, TABLE).point_at_folder(
        df.schema.toNullable(), f"{warehouse.root}/never/written"
    )
    warehouse.overwrite(TABLE, df, partition_by)
    assert_table_contents(warehouse, [(0, "a")])


def test_managed_table_with_same_name_is_not_overwritten(spark, warehouse):
    spark.sql("CREATE SCHEMA test")
    spark.range(3).write.saveAsTable(TABLE)
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.overwrite(TABLE, spark.range(1))
    assert spark.table(TABLE).count() == 3 and not warehouse.exists(TABLE)


def test_missing_table_and_invalid_names_raise(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read("test.absent")
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.read("test.x; DROP SCHEMA test")
    with pytest.raises(ValueError, match="as a pattern"):
        Warehouse(warehouse.spark, f"{warehouse.root}[1]")


def test_conflicting_commit_of_same_version_is_rejected(warehouse):
    log = CommitLog(warehouse.files, f"{warehouse.root}/contested")
    log.commit({"number": 1, "writer": "first"})
    with pytest.raises(ConcurrentWriteError):
        log.commit({"number": 1, "writer": "second"})
    assert log.latest()["writer"] == "first"
