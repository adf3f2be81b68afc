"""Queries that validate, parse and compare downloaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from quotewatch.operators.downloads import infer_schemas, revisions
from quotewatch.operators.prices import PRICE_STAT_COLUMNS
from quotewatch.plans import downloads
from quotewatch.queries.inputs import AS_OF_YEAR
from quotewatch.session import repartition_small_scan
from quotewatch.sources.feeds import DOWNLOADS
from quotewatch.sources.warehouse import Warehouse


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(DOWNLOADS.read(spark, data_dir), "file_id")


def download_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the downloads, save the rejected ones, and return each file's status and line counts."""
    validation_df = downloads.screen_downloads(
        Warehouse.scratch(spark), _files(spark, data_dir)
    )
    return validation_df.select("file_id", "feed", "status", "n_lines", "n_malformed")


def csv_malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save valid lines, quarantine malformed ones, and return the quarantined lines with their location and reason."""
    return downloads.quarantine_lines(Warehouse.scratch(spark), _files(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each accepted file's schema from all of its values."""
    return infer_schemas(_files(spark, data_dir))


def series_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return the dates and values from all price and volatility files, regardless of header layout."""
    return downloads.ingest_series(Warehouse.scratch(spark), _files(spark, data_dir))


def listings_csv_optional_columns(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Ingest all listings files and return the enriched rows, filling missing columns with nulls."""
    return downloads.ingest_listings(
        Warehouse.scratch(spark), _files(spark, data_dir), as_of_year
    )


def latest_download_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return monthly gas and gold prices from the latest valid download for each series."""
    monthly_df = downloads.load_latest_prices(
        Warehouse.scratch(spark), _files(spark, data_dir)
    )
    return monthly_df.select(
        "feed", "series_id", "year", "month", "file_id", *PRICE_STAT_COLUMNS
    )


def overwrite_schema_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each series' downloads as overwrites, rejecting those that would change its schema."""
    actions_df = downloads.overwrite_guarded(
        Warehouse.scratch(spark), _files(spark, data_dir)
    )
    return actions_df.select(
        "file_id",
        "feed",
        "series_id",
        "action",
        "added_columns",
        "missing_columns",
        "saved_rows",
    )


def download_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each valid download against the previous one in its series, listing added, removed and revised dates."""
    return revisions(_files(spark, data_dir))
