"""Spark session setup and helpers for the shared directory, checkpointing and partitioning."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Performance and housekeeping settings only; none of them affects results.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Feeds are highly compressible text that is expensive to parse, so even small files benefit from several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # A detection run executes about a dozen query plans, which the next feed or delivery reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Rows per task in NumPy stages: enough to amortize task overhead, few enough to keep retries cheap.
MIN_TASK_ROWS = 500
MAX_TASK_ROWS = 250_000

# Cost is skewed across groups, so run several waves of tasks once each task can get this many rows.
TARGET_TASK_ROWS = 12_000
MAX_WAVES = 3

# Rows per task in stages that sort or hash narrow rows in memory; this many take a few hundred megabytes.
HELD_TASK_ROWS = 500_000


def build_session(
    app_name: str = "quotewatch",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return the active session, or create one with ``settings`` overriding the library defaults."""
    if (active_session := SparkSession.getActiveSession()) is not None:
        return active_session
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, which the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="quotewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/quotewatch-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_measured(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame``, collecting its row count (``rows``) and the given aggregates in the same pass."""
    observation = Observation()
    metric_columns = [measure.alias(name) for name, measure in measures.items()]
    checkpointed_df = checkpoint(
        frame.observe(observation, F.expr("count(1) as rows"), *metric_columns)
    )
    return checkpointed_df, observation.get


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks to use for a numerical stage over ``n_rows`` rows.

    Adaptive query execution sizes tasks by bytes, which leaves cores idle when rows are small but CPU-intensive.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = min(MAX_WAVES, n_rows // (n_cores * TARGET_TASK_ROWS))
    return max(
        1,
        min(n_cores, n_rows // MIN_TASK_ROWS),
        n_waves * n_cores,
        math.ceil(n_rows / MAX_TASK_ROWS),
    )


def repartition_by_row_count(rows: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``key`` so that each partition fits in memory.

    Spark sizes partitions by compressed bytes, but feed rows take many times more memory when sorted or hashed.
    A subsequent aggregation or window by ``key`` needs no additional shuffle.
    """
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism, n_rows // MIN_TASK_ROWS
    )
    return rows.repartition(
        max(2, parallelism, math.ceil(n_rows / HELD_TASK_ROWS)), *key
    )


def repartition_small_scan(scan_df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small scan across all cores by a high-cardinality ``key``; return larger scans unchanged.

    Spark divides a few small files into one split per core, but most of those splits contain no row group.
    """
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        scan_df.rdd.getNumPartitions() <= n_cores
        and 2 * len(scan_df.inputFiles()) < n_cores
    )
    return scan_df.repartition(n_cores, *key) if is_small else scan_df


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All steps run to completion before the first failure, if any, is raised.
    """
    steps = list(steps)
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
