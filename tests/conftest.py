import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from pathlib import Path

import pytest

from quotewatch.detectors import groups, model_table
from quotewatch.detectors.neighbours import cells, search
from quotewatch.operators import quantiles, skew
from quotewatch.session import build_session
from quotewatch.sources.warehouse import Warehouse
from tests.awkward_feeds import write_feeds, write_minimal_feeds
from tests.support import DATASETS, Dataset

DATASET_WRITERS = {
    "awkward": write_feeds,
    "empty": partial(write_minimal_feeds, n_copies=0),
    "single": partial(write_minimal_feeds, n_copies=3),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The optimising JIT compiler costs more than it saves across thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    session = build_session("quotewatch-tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    yield Warehouse(spark, str(tmp_path / "warehouse"))
    for schema in ("test", "etl", "ml", "live", "quarantine"):
        spark.sql(f"DROP SCHEMA IF EXISTS {schema} CASCADE")


@pytest.fixture(scope="session")
def datasets(tmp_path_factory):
    @cache
    def get_dataset(name: str) -> Dataset:
        if name in DATASET_WRITERS:
            return Dataset(DATASET_WRITERS[name](tmp_path_factory.mktemp(name)))
        return Dataset(Path(os.environ["TEST_DATA_DIR"]) / name)

    return get_dataset


@pytest.fixture(params=DATASETS)
def dataset(request, datasets):
    return datasets(request.param)


@pytest.fixture(scope="session")
def awkward(datasets):
    return datasets("awkward")


@pytest.fixture(scope="module")
def finished_queries(request, spark, datasets):
    """Run the queries for the module's selected tests concurrently, since each mostly waits on tiny Spark jobs."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    runs = dict.fromkeys(
        (test.callspec.params["query"], datasets(test.callspec.params["dataset"]))
        for test in tests
    )
    with ThreadPoolExecutor(4) as pool:
        return {
            run: pool.submit(
                lambda query, data: query(spark, data.folder).toArrow(), *run
            )
            for run in runs
        }


@pytest.fixture
def result(finished_queries, query, dataset):
    return finished_queries[query, dataset].result()


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def small_cells(monkeypatch):
    """Lower the cell thresholds so a few thousand rows need multiple cell levels and passes, as billions would."""
    thresholds = {
        "SMALL_CELL_ROWS": 50,
        "LARGE_CELL_ROWS": 100,
        "CROWDED_CELL_ROWS": 250,
        "CUTS_PER_CELL": 6,
    }
    for name, value in thresholds.items():
        monkeypatch.setattr(cells, name, value)
    monkeypatch.setattr(search, "CHEAP_VISITS", 0)


@pytest.fixture
def nothing_fits(monkeypatch, small_cells):
    """Force the code paths for data too large to broadcast or collect."""
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 200)
    monkeypatch.setattr(model_table, "BROADCAST_MODELS", 0)
    monkeypatch.setattr(groups, "SLICE_ROWS", 200)
    monkeypatch.setattr(search, "SLICE_ROWS", 200)
    monkeypatch.setattr(quantiles, "SORTED_VALUES", 100)
