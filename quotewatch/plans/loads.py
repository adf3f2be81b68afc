"""The four load jobs, each of which overwrites a feed's typed raw table and its derived table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quotewatch.operators.listings import (
    build_category_history,
    enrich_listings,
    typed_listings,
)
from quotewatch.operators.prices import monthly_prices, typed_prices
from quotewatch.operators.volatility import (
    clean_bars,
    monthly_totals,
    compute_weekly_totals,
)
from quotewatch.plans.runs import job_run
from quotewatch.sources.feeds import (
    GAS,
    GOLD,
    LISTINGS,
    VOLATILITY,
    Feed,
    InvalidDeliveryError,
)
from quotewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WEEKLY_VOLATILITY_TABLE = "etl.vix_weekly"
GAS_BY_YEAR_TABLE = "etl.natural_gas_prices_by_year"
CATEGORY_HISTORY_TABLE = "etl.nasdaq_history"


@dataclass(frozen=True)
class SavedTable:
    """The name, storage location and preview rows of a table written by a load."""

    name: str
    location: str
    preview: list[Row]


@dataclass(frozen=True)
class LoadConfig:
    """Configuration for loading one feed into its raw and derived tables.

    Attributes:
        feed: The source feed.
        raw_table: Output table for all source rows, after type casting by ``clean``.
        derived_table: Output table for ``derive`` applied to the raw table; this is the detectors' input.
    """

    feed: Feed
    raw_table: str
    clean: Callable[[DataFrame], DataFrame]
    derived_table: str
    derive: Callable[[DataFrame], DataFrame]

    def derived(self, delivered: DataFrame) -> DataFrame:
        """Return the derived rows without writing any tables."""
        return self.derive(self.clean(delivered))

    @property
    def broken_lines_table(self) -> str:
        """The quarantine table for malformed lines from the latest CSV delivery."""
        return f"quarantine.{self.feed.name}_broken_lines"

    def run(
        self, warehouse: Warehouse, source: DataFrame | str, multi_line: bool = True
    ) -> list[SavedTable]:
        """Overwrite both tables from a DataFrame or a data directory, and return a summary of each.

        The derived table is computed from the saved raw table, so strings are parsed only once. CSV files
        with a missing required column or no well-formed lines fail the job before either table changes. If no
        field contains a line break, disable ``multi_line`` to avoid an extra pass over large files.
        """
        with job_run(warehouse, f"{self.feed.name}_load"):
            source_df = (
                self._read(warehouse, source, multi_line)
                if isinstance(source, str)
                else source
            )
            raw_df = warehouse.overwrite(self.raw_table, self.clean(source_df))
            warehouse.overwrite(self.derived_table, self.derive(raw_df))
            return [
                _report_saved_table(warehouse, name)
                for name in (self.raw_table, self.derived_table)
            ]

    def _read(self, warehouse: Warehouse, data_dir: str, multi_line: bool) -> DataFrame:
        if not (path := self.feed.csv_path(warehouse.spark, data_dir)):
            return self.feed.read(warehouse.spark, data_dir)
        delivery = self.feed.read_csv(warehouse.spark, path, multi_line)
        if n_malformed := warehouse.overwrite(
            self.broken_lines_table, delivery.broken_lines
        ).count():
            log.warning(
                "%d broken lines of %s are set aside in %s",
                n_malformed,
                path,
                self.broken_lines_table,
            )
        if not delivery.rows.select().take(1):
            raise InvalidDeliveryError(f"{path} holds no well-formed line.")
        return delivery.rows


def _report_saved_table(warehouse: Warehouse, name: str) -> SavedTable:
    summary = SavedTable(name, warehouse.location(name), warehouse.preview(name))
    log.info(
        "Saved %s at %s, beginning with %.500s",
        summary.name,
        summary.location,
        summary.preview,
    )
    return summary


# Downstream consumers depend on these table names.
GAS_LOAD = LoadConfig(
    GAS,
    raw_table="etl.natural_gas_prices_raw",
    clean=typed_prices,
    derived_table="etl.natural_gas_prices_monthly_agg",
    derive=partial(monthly_prices, by=[GAS.series]),
)
GOLD_LOAD = LoadConfig(
    GOLD,
    raw_table="etl.gold_prices_raw",
    clean=typed_prices,
    derived_table="etl.gold_prices_monthly_agg",
    derive=partial(monthly_prices, by=[GOLD.series]),
)
VOLATILITY_LOAD = LoadConfig(
    VOLATILITY,
    raw_table="etl.vix_raw_daily",
    clean=clean_bars,
    derived_table="etl.vix_monthly_agg",
    derive=monthly_totals,
)


def listings_load(as_of_year: int | None = None) -> LoadConfig:
    """Return the listings load config. Listing recency is relative to ``as_of_year`` (default: the current year)."""
    return LoadConfig(
        LISTINGS,
        raw_table="etl.nasdaq_listings_raw",
        clean=typed_listings,
        derived_table="etl.nasdaq_listings_enriched",
        derive=partial(enrich_listings, as_of_year=as_of_year),
    )


def all_loads(as_of_year: int | None = None) -> dict[str, LoadConfig]:
    """Return the four load configs, keyed by feed name."""
    return {
        load.feed.name: load
        for load in (GAS_LOAD, GOLD_LOAD, VOLATILITY_LOAD, listings_load(as_of_year))
    }


def save_weekly_volatility(warehouse: Warehouse, delivered: DataFrame) -> DataFrame:
    """Overwrite and return the weekly volatility table."""
    with job_run(warehouse, "volatility_weekly"):
        return warehouse.overwrite(
            WEEKLY_VOLATILITY_TABLE, compute_weekly_totals(clean_bars(delivered))
        )


def save_gas_by_year(warehouse: Warehouse, delivered: DataFrame) -> DataFrame:
    """Overwrite and return the typed gas prices, partitioned by year so date range reads can prune partitions."""
    with job_run(warehouse, "gas_by_year"):
        prices_df = typed_prices(delivered).withColumn("year", F.year("quote_date"))
        return warehouse.overwrite(GAS_BY_YEAR_TABLE, prices_df, ["year"])


def save_category_history(warehouse: Warehouse, delivered: DataFrame) -> DataFrame:
    """Overwrite and return the history table of each company's size category periods."""
    with job_run(warehouse, "listing_history"):
        return warehouse.overwrite(
            CATEGORY_HISTORY_TABLE, build_category_history(typed_listings(delivered))
        )
