"""Data quality counts that expose the parse failures that permissive casting would otherwise hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.functions.parsing import (
    is_finite,
    read_date,
    read_number,
    read_whole_number,
    trim_white_space,
)

# The parser for each string column of the market feeds.
COLUMN_PARSERS = {
    "quote_date": read_date,
    "price": read_number,
    "vix_open": read_number,
    "vix_high": read_number,
    "vix_low": read_number,
    "vix_close": read_number,
    "market_capitalization": read_number,
    "ipo_year": read_whole_number,
}


def count_cast_failures(raw_df: DataFrame) -> DataFrame:
    """Count each parsed column's missing, unparseable, non-finite and valid values in one pass."""
    col_names = [name for name in raw_df.columns if name in COLUMN_PARSERS]
    parsed_df = raw_df.select(
        *col_names,
        *[
            COLUMN_PARSERS[name](F.col(name)).alias(f"read_{name}")
            for name in col_names
        ],
    )
    reports = []
    for name in col_names:
        value = F.col(f"read_{name}")
        n_unparseable = F.count_if(
            value.isNull() & (trim_white_space(F.col(name)) != "")
        )
        n_valid = (
            F.count_if(is_finite(value))
            if COLUMN_PARSERS[name] is read_number
            else F.count(value)
        )
        reports.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("n_rows"),
                (F.count("*") - F.count(value) - n_unparseable).alias("n_missing"),
                n_unparseable.alias("n_unreadable"),
                (F.count(value) - n_valid).alias("n_not_finite"),
                n_valid.alias("n_valid"),
            )
        )
    return parsed_df.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))
