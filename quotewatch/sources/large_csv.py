"""Parallel reading of large CSV files whose quoted fields may contain line breaks.

Spark reads such a file in a single task, because a split cannot tell whether it starts inside quotes. This module
reads it as plain text in splits. One aggregation computes each split's final quote state for both possible initial
states, which is enough to resolve every split. The driver collects only a summary and at most one partial record
per split, and no lines are shuffled.
"""

import csv
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewatch.sources.files import Files

COMPRESSED_FILENAME_PATTERN = r"(?i)\.(gz|gzip|deflate|bz2|lz4|snappy|zst|zstd)$"
HEADER_BYTES = 1 << 20

# As in Spark's reader, a quote opens only at the start of a field, and text after the closing one runs to the comma.
_OPEN_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'


@dataclass(frozen=True)
class LargeFile:
    """A CSV file larger than one split, whose ``header`` ends after ``header_lines`` lines."""

    uri: str
    line_end: str
    header: list[str]
    header_lines: int


@dataclass
class _Split:
    """An input split: a contiguous range of lines in a file.

    Attributes:
        file: Hash of the file path.
        data_from: First data line number; lines with a lower number belong to the header.
        file_end: Number of the file's last line if it is in this split; it ends a record even inside quotes.
        carried: Lines of a partial record carried over from earlier splits, which the first line continues.
    """

    file: int
    data_from: int
    file_end: int = -1
    carried: list[bytes] = field(default_factory=list)


def list_large_files(spark: SparkSession, path: str) -> list[LargeFile]:
    """Return the uncompressed files below ``path`` that exceed ``spark.sql.files.maxPartitionBytes``."""
    parse_byte_size = getattr(
        spark.sparkContext._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    is_large = F.col("length") > parse_byte_size(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )
    candidates_df = _listing(spark, path).filter(
        is_large & ~F.col("path").rlike(COMPRESSED_FILENAME_PATTERN)
    )
    large_files = []
    for file_path, uri in candidates_df.select("path", "_metadata.file_path").collect():
        head = (
            Files(spark, file_path)
            .read_start(file_path, HEADER_BYTES)
            .decode("utf-8-sig", "replace")
        )
        if line_end := re.search("\r\n?|\n", head):
            reader = csv.reader(f"{line}\n" for line in re.split("\r\n?|\n", head))
            large_files.append(
                LargeFile(
                    uri, line_end[0], next(filter(None, reader), []), reader.line_num
                )
            )
    return large_files


def read_records(
    spark: SparkSession, path: str, files: Sequence[LargeFile]
) -> DataFrame:
    """Return the text of each data ``record`` in ``files``, with its ``line_end``, ``_file`` and ``_modified``."""
    line_endings = sorted({file.line_end for file in files})
    record_dfs = [
        _assemble_records(
            spark, path, [file for file in files if file.line_end == ending]
        )
        for ending in line_endings
    ]
    metadata_df = _listing(spark, path).selectExpr(
        "_metadata.file_path as _file", "modificationTime as _modified"
    )
    metadata_df = metadata_df.filter(
        F.col("_file").isin([file.uri for file in files])
    ).withColumn("file", F.xxhash64("_file"))
    return (
        reduce(DataFrame.union, record_dfs)
        .join(F.broadcast(metadata_df), "file")
        .drop("file")
    )


def _listing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True)


def _assemble_records(
    spark: SparkSession, path: str, files: Sequence[LargeFile]
) -> DataFrame:
    lines_df = _read_numbered_lines(spark, path, files)
    broadcast_splits = spark.sparkContext.broadcast(_collect_splits(lines_df, files))
    input_df = lines_df.select(
        "number", F.col("line").cast("binary"), "opens", "stays_open"
    )
    records_df = input_df.mapInArrow(
        lambda batches: _merge_lines_into_records(batches, broadcast_splits.value),
        "file bigint, record binary",
    )
    return records_df.select(
        "file",
        F.col("record").cast("string"),
        F.lit(files[0].line_end).alias("line_end"),
    )


def _read_numbered_lines(
    spark: SparkSession, path: str, files: Sequence[LargeFile]
) -> DataFrame:
    """Read ``files`` as numbered lines with quote state flags.

    The flags indicate whether a line ends in quotes when it starts outside (``opens``) or inside (``stays_open``) them.
    """
    text_df = spark.read.text(path, lineSep=files[0].line_end, recursiveFileLookup=True)
    text_df = text_df.filter(
        F.col("_metadata.file_path").isin([file.uri for file in files])
    )
    line = (
        F.col("value")
        if files[0].line_end == "\n"
        else F.explode(F.split("value", "\n"))
    )
    text_df = text_df.select(
        F.xxhash64("_metadata.file_path"), "_metadata.file_block_start", line
    )._jdf
    # Spark recomputes splits from the available cores whenever it plans a scan. Using the RDD pins them across passes.
    lines_df = DataFrame(
        spark._jsparkSession.createDataFrame(text_df.rdd(), text_df.schema()), spark
    )
    line = F.col("line")
    has_quote = F.col("line").contains('"')
    return lines_df.toDF("file", "start", "line").withColumns(
        {
            "number": F.monotonically_increasing_id(),
            "opens": has_quote & line.rlike(ENDS_IN_QUOTES_PATTERN),
            "stays_open": ~has_quote
            | F.concat(F.lit('"'), line).rlike(ENDS_IN_QUOTES_PATTERN),
        }
    )


def _collect_splits(
    lines_df: DataFrame, files: Sequence[LargeFile]
) -> dict[int, _Split]:
    """Collect split metadata on the driver, keyed by each split's first line number."""
    spark = lines_df.sparkSession
    transitions = F.expr(
        "sort_array(collect_list(if(opens or not stays_open, struct(number, opens, stays_open), null)))"
    )
    # Tracks the first line of the partial record: null if there is none, -1 if it started in an earlier split.
    record_start_expr = "(since, at) -> if(since is null, if(at.opens, at.number, null), if(at.stays_open, since, null))"
    headers_df = spark.createDataFrame(
        [(file.uri, file.header_lines) for file in files],
        "uri string, header_lines int",
    )
    summaries_df = (
        lines_df.groupBy("file", "start")
        .agg(
            F.min("number").alias("first"),
            F.count("*").alias("n_lines"),
            transitions.alias("turns"),
        )
        .withColumn(
            "if_outside", F.expr(f"aggregate(turns, bigint(null), {record_start_expr})")
        )
        .withColumn("if_inside", F.expr(f"aggregate(turns, -1L, {record_start_expr})"))
        .join(
            F.broadcast(
                headers_df.select(F.xxhash64("uri").alias("file"), "header_lines")
            ),
            "file",
        )
        .drop("turns")
    )
    splits = {}
    carryover_offsets = {}
    partial_records = []
    for file, file_splits in groupby(
        sorted(summaries_df.collect(), key=attrgetter("file", "start")),
        attrgetter("file"),
    ):
        n_preceding_lines, pending_offsets = 0, []
        for split in file_splits:
            splits[split.first] = _Split(
                file, split.first + split.header_lines - n_preceding_lines
            )
            carryover_offsets[split.first], n_preceding_lines = (
                pending_offsets,
                n_preceding_lines + split.n_lines,
            )
            if (
                record_start := split.if_inside if pending_offsets else split.if_outside
            ) is None:
                pending_offsets = []
            else:
                pending_offsets = (
                    [*pending_offsets, split.start]
                    if record_start < 0
                    else [split.start]
                )
                partial_records.append((file, split.start, record_start))
        splits[split.first].file_end = split.first + split.n_lines - 1
    if partial_records:
        partial_records_df = F.broadcast(
            spark.createDataFrame(
                partial_records, "file bigint, start bigint, since bigint"
            )
        )
        carryover_df = lines_df.join(partial_records_df, ["file", "start"]).filter(
            "number >= since"
        )
        lines_by_split = {}
        for file, offset, _, line in sorted(
            carryover_df.selectExpr("file", "start", "number", "binary(line)").collect()
        ):
            lines_by_split.setdefault((file, offset), []).append(bytes(line))
        for first_line, split in splits.items():
            split.carried = [
                line
                for offset in carryover_offsets[first_line]
                for line in lines_by_split[split.file, offset]
            ]
    return splits


def _merge_lines_into_records(
    batches: Iterator[pa.RecordBatch], splits: Mapping[int, _Split]
) -> Iterator[pa.RecordBatch]:
    """Merge lines into records, emitting each from the split where it ends and skipping headers and empty lines."""
    first_line_numbers = np.fromiter(splits, np.int64)
    for batch in filter(len, batches):
        split_boundaries = np.flatnonzero(
            np.isin(batch["number"].to_numpy(), first_line_numbers)
        )
        for start, end in pairwise(sorted({0, *split_boundaries.tolist(), len(batch)})):
            chunk = batch[start:end]
            line_numbers = chunk["number"].to_numpy()
            if line_numbers[0] in splits:
                split = splits[line_numbers[0]]
                buffered_lines = pa.array(split.carried, pa.binary())
            record_ends = np.flatnonzero(
                ~_compute_quote_state(chunk, len(buffered_lines) > 0)
                | (line_numbers == split.file_end)
            )
            lines = pa.concat_arrays([buffered_lines, chunk["line"].cast(pa.binary())])
            offsets = np.r_[0, record_ends + len(buffered_lines) + 1]
            records = pc.binary_join(
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), b"\n"
            )
            is_data = (line_numbers[record_ends] >= split.data_from) & (
                pc.binary_length(records).to_numpy() > 0
            )
            buffered_lines = lines[offsets[-1] :]
            yield pa.record_batch(
                {
                    "file": np.full(is_data.sum(), split.file),
                    "record": records.filter(is_data),
                }
            )


def _compute_quote_state(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes.

    Counts the state toggles since the last line whose final state does not depend on its initial state.
    """
    opens, stays_open = (
        lines[name].to_numpy(zero_copy_only=False) for name in ("opens", "stays_open")
    )
    toggle_counts = np.cumsum(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), -1)
    )
    return (
        toggle_counts
        + np.where(
            last_reset < 0,
            starts_in_quotes,
            opens[last_reset] - toggle_counts[last_reset],
        )
    ) % 2 == 1
