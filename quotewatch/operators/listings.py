"""Company listings: type casting, market cap categories, latest records and category history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewatch.functions.names import column
from quotewatch.functions.parsing import (
    ascii_upper,
    finite_or_null,
    is_finite,
    read_number,
    read_whole_number,
)
from quotewatch.operators.ordering import (
    ARRIVAL_ORDER,
    in_ordered_chunks,
    latest_per_key,
)

# Lower bounds of the market cap categories in billions, and the maximum age in years of a recent IPO.
LARGE_CAP_BILLIONS = 10
MID_CAP_BILLIONS = 2
RECENT_IPO_YEARS = 5

ENRICHED_COLUMNS = (
    "market_cap",
    "ipo_year",
    "market_cap_billions",
    "market_cap_category",
    "is_recent_ipo",
)


def typed_listings(delivered: DataFrame) -> DataFrame:
    """Add ``market_cap`` and cast ``ipo_year``. Each is all null if its source column is missing."""

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in delivered.columns else F.lit(None).cast("string")

    return delivered.select(
        *[
            column(name)
            for name in delivered.columns
            if name not in ("market_cap", "ipo_year")
        ],
        read_number(col_or_null("market_capitalization")).alias("market_cap"),
        read_whole_number(col_or_null("ipo_year")).alias("ipo_year"),
    )


def enrich_listings(
    listings: DataFrame, as_of_year: int | None = None, unknown_label: str = "Small Cap"
) -> DataFrame:
    """Add market cap in billions, its category and a recent IPO flag as of ``as_of_year`` (default: current year)."""
    year = F.year(F.current_date()) if as_of_year is None else F.lit(as_of_year)
    cap_billions = F.col("market_cap") / 1e9
    return listings.withColumns(
        {
            "market_cap_billions": cap_billions,
            "market_cap_category": size_category(cap_billions, unknown_label),
            "is_recent_ipo": F.coalesce(
                F.col("ipo_year").between(year - RECENT_IPO_YEARS, year), F.lit(False)
            ),
        }
    )


def size_category(cap_billions: Column, unknown_label: str = "Small Cap") -> Column:
    """Categorise a market cap. NaN sorts above every number, so it is large cap; null maps to ``unknown_label``."""
    return (
        F.when(cap_billions.isNull(), unknown_label)
        .when(cap_billions >= LARGE_CAP_BILLIONS, "Large Cap")
        .when(cap_billions >= MID_CAP_BILLIONS, "Mid Cap")
        .otherwise("Small Cap")
    )


def normalised_symbol() -> Column:
    """Return ``symbol`` trimmed and upper-cased, or null if it is blank."""
    return F.nullif(ascii_upper(F.trim("symbol")), F.lit(""))


def normalise_symbols(listings: DataFrame) -> DataFrame:
    """Normalise ``symbol`` for use as the company key, dropping rows where it is null or blank."""
    return listings.filter(F.trim("symbol") != "").withColumn(
        "symbol", normalised_symbol()
    )


def get_latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest record for each company."""
    return latest_per_key(normalise_symbols(listings), ["symbol"], ARRIVAL_ORDER)


def summarise_categories(enriched_df: DataFrame) -> DataFrame:
    """Aggregate company count, missing or non-finite cap count and total cap by category and recent IPO flag."""
    market_cap = finite_or_null(F.col("market_cap"))
    return enriched_df.groupBy("market_cap_category", "is_recent_ipo").agg(
        F.count("*").alias("n_companies"),
        F.count_if(market_cap.isNull()).alias("n_without_cap"),
        (F.sum(market_cap) / 1e9).alias("total_cap_billions"),
    )


def build_category_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each company's market cap category; the current row has a null ``valid_to``.

    Periods are first computed within chunks of a company's records. Only a chunk's first and last
    periods can cross a chunk boundary, so only those are merged per company.
    """
    valid_df = normalise_symbols(listings).filter(is_finite(F.col("market_cap")))
    records_df = valid_df.groupBy("symbol", "landed_at").agg(
        F.max_by("market_cap", "record_id").alias("market_cap")
    )
    records_df = in_ordered_chunks(records_df, ["symbol"], ["landed_at"]).select(
        "symbol",
        "chunk",
        F.col("landed_at").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        size_category(F.col("market_cap") / 1e9).alias("market_cap_category"),
        F.lit(1).alias("n_records"),
    )
    periods_df = _merge_adjacent_periods(records_df, ["symbol", "chunk"])
    is_boundary = (F.col("period") == 1) | F.isnull("valid_to")
    boundary_df = _merge_adjacent_periods(periods_df.filter(is_boundary), ["symbol"])
    return boundary_df.unionByName(periods_df.filter(~is_boundary).drop("chunk")).drop(
        "period"
    )


def _merge_adjacent_periods(periods_df: DataFrame, by: list[str]) -> DataFrame:
    """Close each open period at the start of the next, and merge the two if they have the same category."""
    window = Window.partitionBy(*by).orderBy("valid_from")
    prev_open_category = F.lag(
        F.when(F.isnull("valid_to"), F.col("market_cap_category"))
    ).over(window)
    flagged_df = periods_df.withColumns(
        {
            "starts": ~prev_open_category.eqNullSafe(F.col("market_cap_category")),
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
        }
    )
    return (
        flagged_df.withColumn(
            "period",
            F.count_if("starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*by, "period", "market_cap_category")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("n_records").alias("n_records"),
        )
        .select(
            *by, "period", "valid_from", "valid_to", "market_cap_category", "n_records"
        )
    )
