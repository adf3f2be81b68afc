"""Tests for batch job sources, failure handling and idempotency. All input files are synthetic."""

import os
import shutil
import time
from datetime import UTC, date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from quotewatch.detectors.settings import UnknownMethodError
from quotewatch.operators.features import NoFeaturesError
from quotewatch.plans.alerts import export_labelled_rows, upsert_alerts
from quotewatch.plans.detections import GOLD_DETECTION
from quotewatch.plans.dispatch import (
    dispatch_requests,
    find_anomalies,
    read_requested_anomalies,
)
from quotewatch.plans.hourly import run_cycle
from quotewatch.plans.loads import GAS_LOAD, VOLATILITY_LOAD, listings_load
from quotewatch.plans.runs import JobAlreadyRunningError, JobError, job_run
from quotewatch.session import get_shared_dir
from quotewatch.sources.catalog import MissingTableError
from quotewatch.sources.feeds import GAS, read_csv_with_header
from tests.support import assert_same_rows, collect_rows


def test_loads_volatility_file_in_publisher_format(warehouse, tmp_path):
    path = tmp_path / "volatility_daily.csv"
    path.write_text(
        "Date,VIX Open,VIX Close,Note\n2004-01-02,17.96,18.25,\n2004-01-05,18.45,17.5,x\nxx,1,n/a,\n"
    )
    landed_at = datetime(2026, 1, 2, 3, 4, 5)
    os.utime(path, (0, landed_at.replace(tzinfo=UTC).timestamp()))
    raw, monthly = VOLATILITY_LOAD.run(warehouse, str(tmp_path))
    assert_same_rows(
        map(tuple, monthly.preview), [(0, date(2004, 1, 1), 35.75), (0, None, None)]
    )
    assert [(row.note, row.landed_at) for row in raw.preview] == [
        (note, landed_at) for note in (None, "x", None)
    ]
    assert (
        "vix_open" not in raw.preview[0]
        and len({row.record_id for row in raw.preview}) == 3
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_malformed_lines_are_quarantined(spark, warehouse, tmp_path, multi_line):
    (tmp_path / "gas_daily.csv").write_text(
        "Date,Price\n2021-01-04,3,21\n2021-01-05,4\n2021-01-06\n"
    )
    GAS_LOAD.run(warehouse, str(tmp_path), multi_line)
    assert collect_rows(warehouse.read(GAS_LOAD.raw_table).select("price")) == [(4.0,)]
    malformed_rows = warehouse.read(GAS_LOAD.broken_lines_table).collect()
    assert [row.line_text.strip() for row in malformed_rows] == [
        "2021-01-04,3,21",
        "2021-01-06",
    ]
    assert GAS.read(spark, str(tmp_path)).count() == 1


def test_invalid_file_leaves_raw_and_derived_tables_unchanged(warehouse, tmp_path):
    (tmp_path / "gas_daily.csv").write_text("Date,Price\n2021-01-05,4\n")
    GAS_LOAD.run(warehouse, str(tmp_path))
    for text in (
        "Date,Volume\n2021-01-05,4\n",
        "Date,Price\n",
        "Date,Price\n2021-01-0",
        "<html>503</html>",
        "",
    ):
        (tmp_path / "gas_daily.csv").write_text(text)
        with pytest.raises(JobError, match="gas_load.*(lacks|no well-formed line)"):
            GAS_LOAD.run(warehouse, str(tmp_path))
    assert [
        warehouse.version(name).number
        for name in (GAS_LOAD.raw_table, GAS_LOAD.derived_table)
    ] == [1, 1]


def test_loads_listings_file_without_optional_columns(warehouse, tmp_path):
    (tmp_path / "stock_listings.csv").write_text(
        'Symbol,Company Name,IPO Year\nAB,"A ""B"",\nInc.",2025\n'
    )
    [row] = listings_load(as_of_year=2026).run(warehouse, str(tmp_path))[1].preview
    assert (row.company_name, row.market_cap, row.is_recent_ipo) == (
        'A "B",\nInc.',
        None,
        True,
    )


def test_infers_csv_schema(spark, tmp_path):
    (tmp_path / "prices.csv").write_text("Date,Price\n1997-01-07,3.82\n")
    assert read_csv_with_header(spark, str(tmp_path), infer_types=True).dtypes == [
        ("date", "date"),
        ("price", "double"),
    ]


def test_job_error_includes_job_name_and_cause(warehouse):
    with pytest.raises(JobError, match="gold_detection") as exc_info:
        GOLD_DETECTION.run(warehouse)
    assert isinstance(exc_info.value.__cause__, MissingTableError)


def test_cycle_isolates_feed_failures_and_is_idempotent(warehouse, awkward, tmp_path):
    shutil.copy(Path(awkward.folder) / "gold_monthly.parquet", tmp_path)
    first, second = (
        run_cycle(warehouse, str(tmp_path), ["gas", "gold"]) for _ in range(2)
    )
    assert [failure.job for failure in first.failures] == ["gas_load"]
    assert [row.stage for row in first.tables.collect()] == ["raw", "derived", "scored"]
    assert collect_rows(first.tables.drop("location")) == collect_rows(
        second.tables.drop("location")
    )
    with pytest.raises(ExceptionGroup, match="gas_load"):
        second.raise_failures()


def test_lease_renewal_blocks_concurrent_runs_of_same_job(warehouse):
    with job_run(warehouse, "slow", lease_seconds=1.2):
        time.sleep(1.5)
        with pytest.raises(JobAlreadyRunningError), job_run(
            warehouse, "slow", lease_seconds=1.2
        ):
            pytest.fail("The second run went ahead.")
        with job_run(warehouse, "other"):
            pass
    with job_run(warehouse, "slow"):
        pass


def test_lease_survives_one_failed_renewal_but_expiry_fails_job(warehouse, monkeypatch):
    original_write = warehouse.files.write_text
    pending_errors = []

    def flaky_write(path: str, text: str) -> None:
        if pending_errors:
            raise pending_errors.pop()
        original_write(path, text)

    monkeypatch.setattr(warehouse.files, "write_text", flaky_write)
    with pytest.raises(JobError, match="lease lapsed"), job_run(
        warehouse, "slow", lease_seconds=1.8
    ):
        pending_errors.append(OSError("hiccup"))
        time.sleep(2.2)
        with pytest.raises(JobAlreadyRunningError), job_run(
            warehouse, "slow", lease_seconds=1.8
        ):
            pytest.fail("The second run went ahead.")
        pending_errors.extend([OSError("outage")] * 20)
        time.sleep(2)


def test_stale_lease_from_killed_run_expires(warehouse, tmp_path):
    warehouse.files.write_text(f"{warehouse.root}/_leases/hourly/killed", "")
    os.utime(
        tmp_path / "warehouse" / "_leases" / "hourly" / "killed",
        (0, time.time() - 3600),
    )
    with job_run(warehouse, "hourly"):
        pass


def test_cluster_requires_shared_checkpoint_dir():
    def mock_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({}))


def test_find_anomalies_returns_flagged_rows_and_rejects_invalid_input(
    spark, warehouse
):
    spark.range(21).selectExpr(
        "string(id) as name", "if(id = 3, 900, id) as x"
    ).createOrReplaceTempView("readings")
    assert [
        (row.method, row.name)
        for row in find_anomalies(warehouse, "readings").collect()
    ] == [("isolation_forest", "3")]
    warehouse.overwrite("test.words", spark.table("readings").select("name"))
    with pytest.raises(MissingTableError):
        find_anomalies(warehouse, "test.absent")
    with pytest.raises(NoFeaturesError):
        find_anomalies(warehouse, "test.words")
    with pytest.raises(UnknownMethodError):
        find_anomalies(warehouse, "readings", "foo")


def test_invalid_requests_do_not_block_valid_requests(spark, warehouse):
    warehouse.overwrite(
        "test.readings", spark.range(21).selectExpr("if(id = 3, 900, id) as x")
    )
    warehouse.overwrite("test.words", spark.range(5).selectExpr("string(id) as name"))
    requests_df = spark.createDataFrame(
        [(1, "test.words", "foo"), (2, "TEST.Readings", "Isolation_Forest")],
        ["request_id", "target_table", "detector"],
    )
    responses = collect_rows(dispatch_requests(warehouse, requests_df))
    assert_same_rows(
        responses,
        [(1, "no_features", None, None, None), (2, "ok", "isolation_forest", 21, 1)],
    )
    assert (
        read_requested_anomalies(warehouse, "TEST.Readings", "Isolation_Forest")
        .first()
        .x
        == 900
    )


def test_scores_catalog_table_with_output_column_name_collisions(spark, warehouse):
    colliding_cols = [
        f"'own' as {name}"
        for name in ("Method", "anomaly", "row_no", "forest_score", "lof_anomaly")
    ]
    spark.sql("CREATE SCHEMA test")
    spark.range(21).selectExpr(
        "if(id = 3, 900, id) as score", *colliding_cols
    ).write.saveAsTable("test.outside")
    [row] = find_anomalies(warehouse, "spark_catalog.test.outside").collect()
    assert (row.score, row.Method, row.anomaly, row.row_no, row.input_lof_anomaly) == (
        900,
        *["own"] * 4,
    )
    assert (row.detector_method, row.detector_row_no) == (
        "isolation_forest",
        20,
    ) and row.detector_score > 0.5

    requests_df = spark.sql(
        "SELECT 1 request_id, 'Test.Outside' target_table, 'isolation_forest' detector"
    )
    assert collect_rows(dispatch_requests(warehouse, requests_df)) == [
        (1, "ok", "isolation_forest", 21, 1)
    ]
    assert (
        dispatch_requests(warehouse, requests_df, allowed=[]).first().status
        == "missing_table"
    )


def test_export_overwrites_only_rows_of_exported_method(spark, warehouse):
    lof_df = spark.range(2).selectExpr(
        "id", "1D as lof_score", "int(id) as lof_anomaly"
    )
    lof_and_svm_df = lof_df.selectExpr("*", "2D as svm_score", "int(id) as svm_anomaly")
    assert (
        export_labelled_rows(warehouse, "test.export", lof_and_svm_df, ["id"]).count()
        == 2
    )
    flagged_df = export_labelled_rows(
        warehouse, "test.export", lof_df.replace(1, 0, "lof_anomaly"), ["id"]
    )
    assert (
        collect_rows(flagged_df) == [("ocsvm", 1, 2.0)]
        and warehouse.read("test.export").count() == 4
    )


def test_upsert_alerts_tracks_status_across_runs(spark, warehouse):
    def run_upsert(run_id: str, labels: dict[int, int]) -> dict[int, str]:
        df = spark.createDataFrame(
            list(labels.items()), ["id", "lof_anomaly"]
        ).selectExpr("*", "1D as lof_score")
        return dict(
            collect_rows(
                upsert_alerts(
                    warehouse, "test.alerts", df, ["id"], "lof", run_id
                ).select("id", "status")
            )
        )

    assert run_upsert("first", {1: 1, 2: 1, 3: 1, 4: 0}) == {
        1: "new",
        2: "new",
        3: "new",
    }
    for _ in range(2):
        assert run_upsert("second", {1: 1, 2: 0, 4: 1}) == {
            1: "kept",
            2: "cleared",
            3: "cleared",
            4: "new",
        }
    assert run_upsert("third", {1: 0, 2: 1, 4: 1}) == {
        1: "cleared",
        2: "new",
        3: "cleared",
        4: "kept",
    }
