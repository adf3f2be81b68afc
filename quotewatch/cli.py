"""The command line: one command for each job that a scheduler or an analyst would start."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quotewatch.detectors import reports
from quotewatch.detectors.settings import (
    DEFAULT_SETTINGS,
    FOREST,
    METHODS,
    SVM_SOLVERS,
    Settings,
)
from quotewatch.detectors.store import SavedDetector
from quotewatch.detectors.tables import train as train_detector
from quotewatch.operators.features import NULL_POLICIES, get_numeric_features
from quotewatch.plans import downloads, loads
from quotewatch.plans.accuracy import measure_accuracy
from quotewatch.plans.detections import DETECTIONS
from quotewatch.plans.dispatch import (
    dispatch_requests,
    find_anomalies,
    read_detection_input,
)
from quotewatch.plans.hourly import FEEDS, CycleResult, for_each_feed, run_cycle
from quotewatch.plans.moves import flag_price_moves
from quotewatch.plans.publishing import Destination, publish_feeds
from quotewatch.plans.repairs import repair_volatility
from quotewatch.plans.runs import JobError, job_run
from quotewatch.queries import all_queries
from quotewatch.session import build_session
from quotewatch.sources.feeds import (
    DETECTOR_REQUESTS,
    DOWNLOADS,
    GAS,
    LISTINGS,
    VOLATILITY,
    read_download_files,
)
from quotewatch.sources.warehouse import Warehouse
from quotewatch.streaming import scoring, tables

log = logging.getLogger(__name__)

# Jobs that take a warehouse and the rows of one feed.
FEED_JOBS = {
    "volatility-weekly": (loads.save_weekly_volatility, VOLATILITY),
    "gas-by-year": (loads.save_gas_by_year, GAS),
    "listing-history": (loads.save_category_history, LISTINGS),
    "gas-moves": (flag_price_moves, GAS),
    "volatility-repair": (repair_volatility, VOLATILITY),
    "requests": (dispatch_requests, DETECTOR_REQUESTS),
}
DOWNLOAD_JOBS = {
    "screen": downloads.screen_downloads,
    "quarantine": downloads.quarantine_lines,
    "series": downloads.ingest_series,
    "listings": downloads.ingest_listings,
    "latest-prices": downloads.load_latest_prices,
    "guarded-overwrite": downloads.overwrite_guarded,
}
STREAMS = {
    "gas-months": lambda warehouse, options: tables.GAS_MONTHS,
    "gas-corrections": lambda warehouse, options: tables.GAS_CORRECTIONS,
    "gas-alerts": lambda warehouse, options: scoring.gas_alert_stream(
        _build_detector_settings(options)
    ),
    "volatility-weeks": lambda warehouse, options: tables.VOLATILITY_WEEKS,
    "bar-scores": lambda warehouse, options: scoring.bar_scoring_stream(
        warehouse, options.model
    ),
    "listings": lambda warehouse, options: tables.current_listings_stream(
        options.as_of_year
    ),
    "downloads": lambda warehouse, options: tables.DOWNLOAD_SERIES,
    "publisher-prices": lambda warehouse, options: scoring.publisher_price_stream(
        options.series_method
    ),
}
REPORTS = ("counts", "flagged", "votes", "agreement", "top", "scatter")

Command = Callable[[Warehouse, Namespace], DataFrame | None]


def load(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Overwrite the raw and derived tables of some or all feeds."""

    def run(feed: str) -> None:
        loads.all_loads(options.as_of_year)[feed].run(
            warehouse, options.data, options.multi_line
        )

    return _get_cycle_tables(for_each_feed(warehouse, run, options.feeds or FEEDS))


def detect(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Score the saved derived tables of some or all feeds."""

    def run(feed: str) -> None:
        DETECTIONS[feed].run(
            warehouse,
            replace(DETECTIONS[feed].settings, **_get_setting_overrides(options)),
        )

    return _get_cycle_tables(for_each_feed(warehouse, run, options.feeds or FEEDS))


def refresh(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run one hourly cycle: load, then detect."""
    feeds = options.feeds or FEEDS
    settings = _get_setting_overrides(options)
    return _get_cycle_tables(
        run_cycle(
            warehouse,
            options.data,
            feeds,
            options.as_of_year,
            options.multi_line,
            **settings,
        )
    )


def report(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Summarise a feed's saved detection."""
    detection = DETECTIONS[options.feed]
    offered = detection.candidates(warehouse.read(detection.input_table))
    described = offered.drop(*detection.key).columns
    summarise = {
        "counts": partial(reports.detection_counts, offered, by=detection.by),
        "flagged": partial(reports.flagged_rows, columns=offered.columns),
        "votes": reports.with_votes,
        "agreement": reports.method_agreement,
        "top": partial(
            reports.strangest_rows,
            key=detection.key,
            columns=described,
            n_rows=options.rows,
        ),
        "scatter": partial(
            reports.scatter_bins, features=options.axes or get_numeric_features(offered)
        ),
    }
    return summarise[options.kind](warehouse.read(detection.scored_table))


def scan(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Find the anomalous rows of any table."""
    settings = _build_detector_settings(options)
    return find_anomalies(
        warehouse,
        options.table,
        settings,
        key=options.key,
        **_get_preprocessing_options(options),
    )


def train(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Fit detectors on any table and save them under a name."""
    with job_run(warehouse, f"{options.model}_training"):
        table, known_key = read_detection_input(warehouse, options.table)
        settings = _build_detector_settings(options)
        detector = train_detector(
            table,
            options.key or known_key,
            **_get_preprocessing_options(options),
            settings=settings,
        )
        SavedDetector(warehouse, options.model).save(detector)
        return detector.cutoffs


def score(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Score any table with saved detectors."""
    return (
        SavedDetector(warehouse, options.model)
        .load()
        .score(read_detection_input(warehouse, options.table)[0])
    )


def accuracy(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Measure the detectors against reported incidents, and save the best choice for each feed."""
    return measure_accuracy(warehouse, options.data)


def publish(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Publish the feeds' derived tables and anomalies into a catalog."""
    destination = Destination(
        **{field.name: vars(options)[field.name] for field in fields(Destination)}
    )
    return publish_feeds(
        warehouse, options.data, destination, options.method, options.as_of_year
    )


def job(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run one of the further batch jobs on a feed."""
    run, feed = FEED_JOBS[options.name]
    return run(warehouse, feed.read(warehouse.spark, options.data))


def ingest(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Validate and parse downloaded CSV files."""
    read = read_download_files if options.loose_files else DOWNLOADS.read
    return DOWNLOAD_JOBS[options.name](warehouse, read(warehouse.spark, options.data))


def stream(warehouse: Warehouse, options: Namespace) -> None:
    """Take in the files that have landed since the last run, then stop."""
    stream_job = STREAMS[options.name](warehouse, options)
    if options.backfill:
        stream_job.backfill(
            warehouse,
            stream_job.feed.read(warehouse.spark, options.backfill),
            options.landing,
        )
    else:
        stream_job.run(
            warehouse,
            options.landing,
            options.files_per_batch,
            options.csv,
            options.multi_line,
        )


def show(warehouse: Warehouse, options: Namespace) -> DataFrame | None:
    """Preview a saved table, or list all of them with their locations."""
    if options.superseded:
        for name in [options.table] if options.table else warehouse.tables():
            for folder in warehouse.superseded_folders(name, options.keep_versions):
                print(folder)
        return None
    if options.table:
        return warehouse.read(options.table)
    listed = [
        (name, warehouse.version(name).number, warehouse.location(name))
        for name in warehouse.tables()
    ]
    return warehouse.spark.createDataFrame(
        listed, "table_name string, version int, location string"
    )


def query(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of feeds, leaving the warehouse as it is."""
    return all_queries()[options.name](warehouse.spark, options.data)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status: 1 if a job failed or was refused, after logging why."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotewatch").setLevel(logging.INFO)
    spark = spark or build_session(
        f"quotewatch {options.command.__name__}", options.master, dict(options.conf)
    )
    warehouse = Warehouse(
        spark,
        options.warehouse or f"{spark.conf.get('spark.sql.warehouse.dir')}/quotewatch",
    )
    try:
        result = options.command(warehouse, options)
    except (JobError, ExceptionGroup, ValueError):
        log.exception("Command %s failed", options.command.__name__)
        return 1
    if result is not None:
        if options.save:
            result = warehouse.overwrite(options.save, result)
        result.show(options.rows, truncate=120)
    return 0


def _get_cycle_tables(cycle: CycleResult) -> DataFrame:
    cycle.raise_failures()
    return cycle.tables


def _spark_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_setting_overrides(options: Namespace) -> dict[str, Any]:
    given = {field.name: vars(options).get(field.name) for field in fields(Settings)}
    return {name: value for name, value in given.items() if value is not None}


def _build_detector_settings(options: Namespace) -> Settings:
    return Settings(**_get_setting_overrides(options))


def _get_preprocessing_options(options: Namespace) -> dict[str, Any]:
    return {
        name: vars(options)[name]
        for name in ("features", "by", "null_policy", "scale", "sample_size")
    }


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="quotewatch", description="Market-feed ETL and anomaly detection on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *option_groups: Callable[[ArgumentParser], object]
    ) -> ArgumentParser:
        own = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        own.set_defaults(command=command)
        for add_options in (*option_groups, _add_common_options):
            add_options(own)
        return own

    add(load, _add_feeds, _add_data, _add_as_of_year, _add_single_line)
    add(detect, _add_feeds, _add_detector_options)
    add(
        refresh,
        _add_feeds,
        _add_data,
        _add_as_of_year,
        _add_single_line,
        _add_detector_options,
    )

    own = add(report)
    own.add_argument("feed", choices=FEEDS)
    own.add_argument("kind", choices=REPORTS)
    own.add_argument(
        "--axes",
        nargs=2,
        metavar="FEATURE",
        help="the scatter plot's axes (default: the first two)",
    )

    own = add(scan, _add_table_options, _add_detector_options)
    own.set_defaults(methods=FOREST.methods)
    add(train, _add_table_options, _add_model, _add_detector_options)
    add(score, _add_model).add_argument("table", help="as schema.table")
    add(job, _add_data).add_argument("name", choices=FEED_JOBS)
    add(accuracy, _add_data)

    own = add(publish, _add_data, _add_as_of_year)
    own.add_argument("--method", type=str.lower, choices=METHODS, default="lof")
    for field in fields(Destination):
        own.add_argument(
            f"--{field.name.replace('_', '-')}",
            default=field.default,
            help="default: %(default)s",
        )

    own = add(ingest, _add_data)
    own.add_argument("name", choices=DOWNLOAD_JOBS)
    own.add_argument(
        "--loose-files", action="store_true", help="read DATA/feed=*/series_id=*/*.csv"
    )

    own = add(
        stream, _add_model, _add_as_of_year, _add_single_line, _add_detector_options
    )
    own.add_argument("name", choices=STREAMS)
    own.add_argument(
        "--landing", required=True, help="the folder in which the feed's files land"
    )
    landed = own.add_mutually_exclusive_group()
    landed.add_argument(
        "--csv",
        action="store_true",
        help="the files are the publisher's CSV, not Parquet",
    )
    landed.add_argument(
        "--backfill",
        metavar="DATA",
        help="first land the archived feed from this folder",
    )
    own.add_argument(
        "--files-per-batch", type=int, help="the most files in one delivery"
    )
    own.add_argument(
        "--series-method",
        choices=METHODS,
        default="lof",
        help="the detector of publisher-prices",
    )

    own = add(show)
    own.add_argument("table", nargs="?", help="as schema.table")
    own.add_argument(
        "--superseded",
        action="store_true",
        help="print the folders of earlier versions instead",
    )
    own.add_argument(
        "--keep-versions",
        type=int,
        default=1,
        help="how many of the newest do not count as earlier",
    )

    add(query, _add_data).add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    return parser


def _add_common_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse",
        help="the folder of the saved tables (default: inside Spark's warehouse)",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf", type=_spark_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--save", metavar="TABLE", help="also save the result as this table"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )


def _add_feeds(parser: ArgumentParser) -> None:
    parser.add_argument("feeds", nargs="*", choices=FEEDS, help="default: all")


def _add_data(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="the folder of the feeds, as Parquet or CSV"
    )


def _add_as_of_year(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of-year",
        type=int,
        help="the year for judging recent listings (default: this one)",
    )


def _add_single_line(parser: ArgumentParser) -> None:
    meaning = "no CSV field holds a line break, so several tasks can share a large file"
    parser.add_argument(
        "--single-line", dest="multi_line", action="store_false", help=meaning
    )


def _add_model(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model", default="default", help="the name of the saved detectors"
    )


def _add_table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "table", help="as schema.table, in the warehouse or the session catalog"
    )
    parser.add_argument(
        "--key",
        nargs="+",
        help="columns that identify a row (default: number the rows)",
    )
    parser.add_argument(
        "--features", nargs="+", help="default: all numeric columns except identifiers"
    )
    parser.add_argument(
        "--by", nargs="+", default=(), help="fit one model per value of these columns"
    )
    parser.add_argument(
        "--null-policy",
        choices=NULL_POLICIES,
        default="drop",
        help="how to treat missing features",
    )
    parser.add_argument(
        "--scale", action="store_true", help="standardise the features first"
    )
    parser.add_argument(
        "--sample-size", type=int, help="fit on this many rows; all rows are scored"
    )


def _add_detector_options(parser: ArgumentParser) -> None:
    usual = DEFAULT_SETTINGS
    parser.add_argument(
        "--method",
        dest="methods",
        nargs="+",
        type=str.lower,
        choices=METHODS,
        default=METHODS,
    )
    parser.add_argument(
        "--contamination",
        type=float,
        default=usual.contamination,
        help="the share of rows to flag",
    )
    parser.add_argument("--seed", type=int, default=usual.seed)
    parser.add_argument("--trees", type=int, default=usual.trees)
    parser.add_argument("--neighbours", type=int, default=usual.neighbours)
    parser.add_argument(
        "--classic",
        dest="novelty",
        action="store_false",
        help="let no row be its own neighbour",
    )
    parser.add_argument(
        "--recall",
        type=float,
        default=usual.recall,
        help="below 1, search neighbours approximately",
    )
    parser.add_argument(
        "--svm-solver",
        choices=SVM_SOLVERS,
        help="default: landmarks; exact for a feed's own series",
    )
    parser.add_argument(
        "--svm-tolerance",
        type=float,
        help="the share of the kernel that landmarks may miss",
    )
    parser.add_argument(
        "--clamp",
        action="store_true",
        help="clamp features beyond 1e100 instead of refusing them",
    )
