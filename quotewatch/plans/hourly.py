"""The hourly cycle: run each feed's load job, followed by its detection job."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.settings import Settings
from quotewatch.plans.detections import DETECTIONS
from quotewatch.plans.loads import LoadConfig, all_loads
from quotewatch.plans.runs import JobError
from quotewatch.session import no_rows, run_concurrently
from quotewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FEEDS = tuple(DETECTIONS)
INVENTORY_SCHEMA = (
    "table_name string, feed string, stage string, n_rows bigint, location string"
)


@dataclass(frozen=True)
class CycleResult:
    """The table inventory and job failures from one cycle."""

    tables: DataFrame
    failures: list[JobError]

    def raise_failures(self) -> None:
        """Raise an ``ExceptionGroup`` if any jobs failed."""
        if self.failures:
            raise ExceptionGroup(
                f"Failed jobs: {', '.join(failure.job for failure in self.failures)}",
                self.failures,
            )


def run_cycle(
    warehouse: Warehouse,
    data_dir: str,
    feeds: Sequence[str] = FEEDS,
    as_of_year: int | None = None,
    multi_line: bool = True,
    **settings: Any,
) -> CycleResult:
    """Load and then score each feed, with ``settings`` overriding its default detector settings.

    Each table is replaced atomically, so the cycle can safely be interrupted and rerun.
    """

    def refresh_feed(feed: str) -> None:
        all_loads(as_of_year)[feed].run(warehouse, data_dir, multi_line)
        DETECTIONS[feed].run(warehouse, replace(DETECTIONS[feed].settings, **settings))

    return for_each_feed(warehouse, refresh_feed, feeds)


def for_each_feed(
    warehouse: Warehouse,
    run_jobs: Callable[[str], object],
    feeds: Sequence[str] = FEEDS,
) -> CycleResult:
    """Call ``run_jobs(feed)`` for all feeds concurrently. A job failure skips only that feed's remaining jobs."""

    def try_run_jobs(feed: str) -> JobError | None:
        try:
            run_jobs(feed)
        except JobError as error:
            log.error("%s", error)
            return error
        return None

    outcomes = run_concurrently(
        warehouse.spark, [partial(try_run_jobs, feed) for feed in feeds]
    )
    return CycleResult(
        build_inventory(warehouse, feeds), [failure for failure in outcomes if failure]
    )


def build_inventory(warehouse: Warehouse, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """List the feeds' existing tables with their stage, row count and storage location."""
    entry_dfs = []
    for feed in feeds:
        load = all_loads()[feed]
        tables_by_stage = {
            "raw": load.raw_table,
            "derived": load.derived_table,
            "scored": DETECTIONS[feed].scored_table,
        }
        entry_dfs += [
            warehouse.read(name).select(
                *map(F.lit, (name, feed, stage)),
                F.count("*"),
                F.lit(warehouse.location(name)),
            )
            for stage, name in tables_by_stage.items()
            if warehouse.exists(name)
        ]
    return reduce(
        DataFrame.union, entry_dfs, no_rows(warehouse.spark, INVENTORY_SCHEMA)
    )


def score_during_load(
    warehouse: Warehouse,
    load: LoadConfig,
    source: DataFrame | str,
    settings: Settings | None = None,
) -> int:
    """Score a feed's derived table concurrently with its next load, so that a slow load does not delay alerts.

    Returns the version number that was scored, which is the complete snapshot from before the load.
    """
    detection = DETECTIONS[load.feed.name]
    version = warehouse.version(load.derived_table)
    jobs = [
        partial(load.run, warehouse, source),
        partial(detection.run, warehouse, settings, version),
    ]
    run_concurrently(warehouse.spark, jobs)
    return version.number
