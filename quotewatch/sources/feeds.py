"""Feed schemas and readers for Parquet and CSV deliveries."""

from collections.abc import Sequence
from dataclasses import dataclass
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from quotewatch.functions.names import column, normalised_name
from quotewatch.sources.files import Files
from quotewatch.sources.large_csv import list_large_files, read_records

CORRUPT_RECORD_COLUMN = "_broken_line"

# RFC 4180 quoting. Validate every file's header and every record's field count, even if few columns are selected.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "columnPruning": False,
}

# A download that lands as a separate file is named <feed>_<series_id>_<fetched_at>_<file_id>.csv.
# The timestamp is formatted as 2025-10-01T09h15m00, with optional fractional seconds.
DOWNLOAD_FILENAME_PATTERN = r"/([a-z]+)_(-?\d+)_([-\d]+T\d\dh\d\dm[.\d]+)_(-?\d+)\.csv$"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class InvalidDeliveryError(ValueError):
    """Delivered files lack a required column or contain no well-formed record."""


@dataclass(frozen=True)
class CsvDelivery:
    """Parsed CSV ``rows``, plus the ``file`` and ``line_text`` of each corrupt record in ``broken_lines``."""

    rows: DataFrame
    broken_lines: DataFrame


@dataclass(frozen=True)
class Feed:
    """The definition of an input feed. Fields that came from CSV remain strings.

    Attributes:
        name: Short name used on the command line and in reports.
        dataset: Dataset name within a data directory.
        schema: Explicit DDL schema, which avoids schema inference on read.
        series: The time series key column, if the feed contains time series.
        arrival: The arrival timestamp column.
        required: Columns that a CSV file must contain to be accepted.
    """

    name: str
    dataset: str
    schema: str
    series: str | None = None
    arrival: str = "landed_at"
    required: tuple[str, ...] = ()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the file or directory ``<data_dir>/<dataset>.parquet``, falling back to ``<dataset>.csv``."""
        if path := self.csv_path(spark, data_dir):
            return self.read_csv(spark, path).rows
        return spark.read.schema(self.schema).parquet(
            f"{data_dir}/{self.dataset}.parquet"
        )

    def csv_path(self, spark: SparkSession, data_dir: str) -> str | None:
        """Return the feed's CSV path in ``data_dir``, or None if it is missing or a Parquet dataset exists."""
        base_path = f"{data_dir}/{self.dataset}"
        fs = Files(spark, data_dir)
        return (
            f"{base_path}.csv"
            if not fs.exists(f"{base_path}.parquet") and fs.exists(f"{base_path}.csv")
            else None
        )

    def read_csv(
        self, spark: SparkSession, path: str, multi_line: bool = True
    ) -> CsvDelivery:
        """Read CSV files that share a header; see ``from_lines`` and ``read_csv_with_header``."""
        return self.from_lines(
            _read_raw_csv_in_splits(
                spark, path, self.csv_header(spark, path, multi_line), multi_line
            )
        )

    def csv_header(
        self, spark: SparkSession, path: str, multi_line: bool = True
    ) -> list[str]:
        """Return the header of the CSV files under ``path``, raising if a required column is missing."""
        reader = spark.read.options(
            **CSV_OPTIONS, multiLine=multi_line, recursiveFileLookup=True
        )
        header = reader.csv(path).columns
        if missing_columns := [
            name for name in self.required if name not in self._columns_under(header)
        ]:
            raise InvalidDeliveryError(
                f"The header {header} of {path} lacks {missing_columns}."
            )
        return header

    def from_lines(self, raw_df: DataFrame, first_record_id: int = 0) -> CsvDelivery:
        """Conform the output of ``read_raw_csv`` to the feed schema, matching columns by name.

        A publisher's file often has only some columns, such as ``Date,Price``. In that case ``record_id`` is
        generated, ``landed_at`` defaults to the file's modification time and the series key defaults to 0.
        Other missing columns are null, and extra columns are kept as strings. A record is rejected as corrupt if
        its field count differs from the header's, or if one of those three columns is present but unparseable.
        """
        target_schema = StructType.fromDDL(self.schema)
        source_columns = self._columns_under(raw_df.columns[:-3])
        defaults = {
            "record_id": F.monotonically_increasing_id() + first_record_id,
            "landed_at": _to_utc_timestamp_ntz(F.col("_modified")),
            self.series: F.lit(0),
        }
        values = (
            dict.fromkeys(target_schema.names, F.lit(None)) | defaults | source_columns
        )
        typed_columns = {
            field.name: values[field.name].try_cast(field.dataType).alias(field.name)
            for field in target_schema
        }
        line_text = F.concat_ws(
            ",", *[F.coalesce(value, F.lit("")) for value in source_columns.values()]
        )
        is_corrupt = _is_corrupt_record(raw_df)
        for name in defaults.keys() & source_columns.keys() & typed_columns.keys():
            is_corrupt |= typed_columns[name].isNull()
        extra_columns = [
            value.alias(name)
            for name, value in source_columns.items()
            if name not in typed_columns
        ]
        corrupt_df = (
            raw_df.filter(is_corrupt)
            .select("_file", F.coalesce(CORRUPT_RECORD_COLUMN, line_text))
            .toDF("file", "line_text")
        )
        return CsvDelivery(
            raw_df.filter(~is_corrupt).select(*typed_columns.values(), *extra_columns),
            corrupt_df,
        )

    def _columns_under(self, header: Sequence[str]) -> dict[str, Column]:
        columns = _columns_by_normalised_name(header)
        if (
            "quote_date" in self.required
            and "quote_date" not in columns
            and "date" in columns
        ):
            columns["quote_date"] = columns.pop("date")
        return columns


def read_raw_csv(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    header: Sequence[str],
    multi_line: bool = True,
) -> DataFrame:
    """Read the CSV files under ``path`` with a batch or streaming reader, failing on a header mismatch.

    Returns the header columns as strings, followed by the corrupt record text, file path and file modification time.
    """
    schema = _build_raw_csv_schema(header)
    raw_df = (
        reader.schema(schema)
        .options(**CSV_OPTIONS, multiLine=multi_line, recursiveFileLookup=True)
        .csv(path)
    )
    return raw_df.selectExpr(
        "*",
        "_metadata.file_path as _file",
        "_metadata.file_modification_time as _modified",
    )


def _build_raw_csv_schema(header: Sequence[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in (*header, CORRUPT_RECORD_COLUMN)]
    )


def _read_raw_csv_in_splits(
    spark: SparkSession, path: str, header: Sequence[str], multi_line: bool
) -> DataFrame:
    """Read like ``read_raw_csv``, but split large files across tasks even if fields may contain line breaks."""
    raw_df = read_raw_csv(spark.read, path, header, multi_line)
    if not multi_line or not (large_files := list_large_files(spark, path)):
        return raw_df
    for file in large_files:
        if list(map(normalised_name, file.header)) != list(
            map(normalised_name, header)
        ):
            raise InvalidDeliveryError(
                f"The header {file.header} of {file.uri} differs from {header}."
            )
    options = {
        name: CSV_OPTIONS[name] for name in ("escape", "columnNameOfCorruptRecord")
    }
    fields = F.from_csv("record", _build_raw_csv_schema(header).toDDL(), options)
    # Wrapping from_csv in explode parses each record once, no matter how many filters reference its fields.
    records_df = read_records(spark, path, large_files).select(
        "*", F.explode(F.array(fields)).alias("fields")
    )
    corrupt_text = F.replace(
        F.col("fields")[CORRUPT_RECORD_COLUMN], F.lit("\n"), "line_end"
    )
    large_files_df = records_df.select(
        *[F.col("fields")[name] for name in header], corrupt_text, "_file", "_modified"
    )
    return raw_df.filter(
        ~F.col("_file").isin([file.uri for file in large_files])
    ).union(large_files_df)


def read_csv_with_header(
    spark: SparkSession, path: str, infer_types: bool = False, multi_line: bool = True
) -> DataFrame:
    """Read arbitrary CSV files with normalised column names, failing on a corrupt record or header mismatch.

    Args:
        spark: The Spark session.
        path: A file, directory or glob accessible to every executor.
        infer_types: Infer the schema in an extra pass; otherwise all columns are strings.
        multi_line: Allow line breaks in quoted fields. Disable it to let Spark split very large files.
    """
    df = spark.read.options(**CSV_OPTIONS).csv(
        path, inferSchema=infer_types, multiLine=multi_line, mode="FAILFAST"
    )
    return df.select(
        *[
            value.alias(name)
            for name, value in _columns_by_normalised_name(df.columns).items()
        ]
    )


def _columns_by_normalised_name(header: Sequence[str]) -> dict[str, Column]:
    columns_by_name: dict[str, Column] = {}
    for header_field in header:
        columns_by_name.setdefault(normalised_name(header_field), column(header_field))
    return columns_by_name


def _is_corrupt_record(raw_df: DataFrame) -> Column:
    """Return a predicate that matches corrupt records.

    It also references a data column, because Spark rejects scans of only the corrupt record column (e.g. a count).
    """
    return F.concat(
        F.col(CORRUPT_RECORD_COLUMN), F.coalesce(raw_df[0], F.lit(""))
    ).isNotNull()


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that reduce the number of tasks needed to list and read many small files.

    By default Spark launches one listing task per file in a micro-batch, and one read task per 32 files.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "64k",
    }


def stream_download_files(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream the files that land under ``folder`` as rows of the downloads feed, one raw file per row.

    A file whose name does not match ``DOWNLOAD_FILENAME_PATTERN`` gets an empty feed name and later fails validation.
    """
    files_df = reader.load(
        folder,
        "binaryFile",
        BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
    )
    feed, series_id, fetched_at, file_id = (
        F.regexp_extract("path", DOWNLOAD_FILENAME_PATTERN, group)
        for group in range(1, 5)
    )
    return files_df.select(
        F.coalesce(file_id.try_cast("bigint"), F.xxhash64("path")).alias("file_id"),
        feed.alias("feed"),
        series_id.try_cast("bigint").alias("series_id"),
        F.translate(fetched_at, "hm", "::")
        .try_cast("timestamp_ntz")
        .alias("fetched_at"),
        F.lit(HTTPStatus.OK.value).alias("http_status"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("csv_text"),
    )


def read_download_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files ``<folder>/feed=<feed>/series_id=<number>/*.csv`` as rows of the downloads feed.

    Each file is treated as a successful download fetched at its modification time.
    """
    files_df = spark.read.load(folder, format="binaryFile", pathGlobFilter="*.csv")
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        "feed",
        F.col("series_id").cast("bigint"),
        _to_utc_timestamp_ntz(F.col("modificationTime")).alias("fetched_at"),
        F.lit(HTTPStatus.OK.value).alias("http_status"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("csv_text"),
    )


def _to_utc_timestamp_ntz(timestamp: Column) -> Column:
    return F.timestamp_add(
        "MILLISECOND", F.unix_millis(timestamp), F.expr("timestamp_ntz '1970-01-01'")
    )


GAS = Feed(
    "gas",
    "gas_daily",
    "record_id bigint, hub_id bigint, reporter_id bigint, quote_date string, price string, remark string,"
    " landed_at timestamp_ntz",
    series="hub_id",
    required=("quote_date", "price"),
)
GOLD = Feed(
    "gold",
    "gold_monthly",
    "record_id bigint, market_id bigint, quote_date string, price string, landed_at timestamp_ntz",
    series="market_id",
    required=("quote_date", "price"),
)
VOLATILITY = Feed(
    "volatility",
    "volatility_daily",
    "record_id bigint, index_id bigint, quote_date string, vix_open string, vix_high string, vix_low string,"
    " vix_close string, landed_at timestamp_ntz",
    series="index_id",
    required=("quote_date", "vix_close"),
)
LISTINGS = Feed(
    "listings",
    "stock_listings",
    "record_id bigint, symbol string, company_name string, sector string, market_capitalization string,"
    " ipo_year string, summary string, landed_at timestamp_ntz",
    required=("symbol",),
)
DOWNLOADS = Feed(
    "downloads",
    "landed_files",
    "file_id bigint, feed string, series_id bigint, fetched_at timestamp_ntz, http_status int, csv_text string",
    arrival="fetched_at",
)
DETECTOR_REQUESTS = Feed(
    "requests",
    "detector_requests",
    "request_id bigint, target_table string, detector string",
)
INCIDENT_REPORTS = Feed(
    "incidents",
    "incident_reports",
    "report_id bigint, gas_record_id bigint, gold_record_id bigint, volatility_record_id bigint,"
    " listings_record_id bigint, finding string",
)

MARKET_FEEDS = (GAS, GOLD, VOLATILITY, LISTINGS)
