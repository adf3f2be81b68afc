"""End-to-end CLI tests covering scheduled and ad hoc usage."""

from pathlib import Path

import pytest

from quotewatch.cli import REPORTS, main
from quotewatch.queries import all_queries
from quotewatch.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def saved(spark, awkward, tmp_path_factory):
    """Return a warehouse populated by one refresh of the gold feed."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("cli")))
    assert (
        main(
            [
                "refresh",
                "gold",
                "--data",
                awkward.folder,
                "--warehouse",
                warehouse.root,
            ],
            spark,
        )
        == 0
    )
    return warehouse


@pytest.fixture
def run(spark, saved, awkward, capsys):
    def run_command(command: str, exit_code: int = 0) -> str:
        assert (
            main(
                [
                    *command.replace("DATA", awkward.folder).split(),
                    "--warehouse",
                    saved.root,
                ],
                spark,
            )
            == exit_code
        )
        return capsys.readouterr().out

    return run_command


def test_detect_requires_loaded_table(run, caplog):
    run("detect volatility", exit_code=1)
    assert (
        "Job volatility_detection failed: Table etl.vix_monthly_agg does not exist"
        in caplog.text
    )
    assert "etl.vix_raw_daily" in run("load volatility --data DATA --single-line")
    assert "ml.vix_anomalies" in run("detect volatility")
    assert "etl.vix_monthly_agg: ocsvm flagged" in caplog.text


@pytest.mark.parametrize("kind", REPORTS)
def test_saved_reports_are_not_empty(run, saved, kind):
    run(f"report gold {kind} --save reports.{kind}")
    assert not saved.read(f"reports.{kind}").isEmpty()


def test_scan_defaults_to_isolation_forest(run):
    assert "isolation_forest" in run("scan etl.gold_prices_monthly_agg")
    assert "lof" in run("scan etl.gold_prices_raw --method LOF --by market_id --scale")
    run("scan etl.absent", exit_code=1)


def test_train_then_score(run):
    assert "svm_cutoff" in run(
        "train etl.gold_prices_raw --model gold --method ocsvm --scale --sample-size 99"
    )
    assert "svm_anomaly" in run("score etl.gold_prices_raw --model gold")
    run("score etl.gold_prices_raw --model absent", exit_code=1)


def test_job_ingest_and_stream_commands_write_tables(run, tmp_path):
    run("job volatility-weekly --data DATA")
    run("ingest screen --data DATA")
    run(f"stream listings --landing {tmp_path} --backfill DATA")
    run(f"stream listings --landing {tmp_path}")
    output = run("show --rows 100")
    assert all(
        name in output
        for name in ("etl.vix_weekly", "quarantine.refused_downloads", "live.listings")
    )
    assert "market_cap_category" in run("show live.listings")
    run("job volatility-weekly --data DATA")
    assert "etl/vix_weekly/table_version=0000000001" in run("show --superseded")


def test_query_by_name(run):
    assert "n_unreadable" in run("query cast_failure_report --data DATA")


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []
