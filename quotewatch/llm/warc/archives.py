"""Reads and writes WARC files using Spark's built-in text source, on any file system that Spark supports."""

import gzip
import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewatch.functions.names import column
from quotewatch.llm.frames import BATCH_BYTES, with_arrow_columns
from quotewatch.llm.warc.records import RECORD_END, get_declared_end_offset
from quotewatch.sources.files import Files

RECORD_START = b"WARC/1."
RECORD_HEADER_PATTERN = re.compile(rb"WARC/1\.[0-9]\r?\n[\w-]+:")

# An incomplete record whose declared size exceeds this limit is not reassembled from subsequent fragments.
MAX_REJOINED_BYTES = 64 << 20

# A gzip member ends with the most significant byte of its uncompressed size, which is zero up to this size.
MEMBER_BYTES = (1 << 24) - 1
GZIP_LEVEL = 6


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record, with the source ``file`` and raw ``record``.

    Files are streamed and split at apparent record headers. A record whose payload embeds WARC content is
    reassembled using its declared length. A record that is truncated or declares the wrong length gets its own
    row, and reading resumes at the next record. Large plain files are split across tasks. A record with embedded
    WARC content that spans two input splits or exceeds 64 MiB stays fragmented and is later reported as ``cut_off``.
    """
    parts = spark.read.text(path, lineSep=(RECORD_END + RECORD_START).decode())
    parts_with_metadata = parts.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").cast("binary"),
    )
    return parts_with_metadata.mapInArrow(
        _reassemble_records, "file string, record binary"
    )


def write_archives(
    df: DataFrame, path: str, record_column: str = "record", compress: bool = True
) -> None:
    """Write raw records to a new directory, one file per partition, skipping null and empty values.

    File names end in ``.warc.gz`` or ``.warc``. Each record is compressed separately so that it can be indexed
    by offset. Records of 16 MiB or more span multiple gzip members.
    """
    records = df.select(column(record_column).cast("binary").alias("record")).filter(
        "length(record) > 0"
    )
    if compress:
        records = with_arrow_columns(
            records, _gzip_members, "record binary", F.col("record")
        )
    # The text sink appends a separator to every value, so strip the common suffix and use it as the separator.
    suffix, extension = (b"\0", ".warc.gz") if compress else (RECORD_END, ".warc")
    stripped_record = F.substring("record", 1, F.length("record") - len(suffix)).cast(
        "string"
    )
    records.select(stripped_record).write.text(
        path, compression="none", lineSep=suffix.decode()
    )
    fs = Files(df.sparkSession, path)
    for part_file in fs.glob(f"{fs.root}/part-*.txt"):
        fs.publish(part_file, part_file.removesuffix(".txt") + extension)


def _gzip_members(records: pa.Array) -> dict:
    def compress_record(record: bytes) -> bytes:
        starts = range(0, len(record), MEMBER_BYTES)
        return b"".join(
            gzip.compress(record[start : start + MEMBER_BYTES], GZIP_LEVEL, mtime=0)
            for start in starts
        )

    return {"record": pa.array(map(compress_record, records.to_pylist()), pa.binary())}


def _reassemble_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble the consecutive parts of each input split into records, yielding size-bounded batches."""
    rows = (
        row
        for batch in batches
        for row in zip(*(values.to_pylist() for values in batch.columns))
    )
    for (file, split_offset), split_rows in groupby(rows, lambda row: row[:2]):
        records, n_bytes = [], 0
        for record in _rejoin_fragments(
            _pieces((part for *_, part in split_rows), starts_file=not split_offset)
        ):
            if n_bytes >= BATCH_BYTES:
                yield pa.record_batch(
                    {"file": [file] * len(records), "record": records}
                )
                records, n_bytes = [], 0
            records.append(record)
            n_bytes += len(record)
        yield pa.record_batch({"file": [file] * len(records), "record": records})


def _pieces(parts: Iterator[bytes], starts_file: bool) -> Iterator[bytes]:
    """Restore the separators in an input split, and also split at headers not preceded by a valid separator."""

    def split_at_headers(data: bytes) -> list[bytes]:
        starts = [
            0,
            *(header.start() for header in RECORD_HEADER_PATTERN.finditer(data, 1)),
        ]
        return [data[start:end] for start, end in zip(starts, [*starts[1:], None])]

    pending = next(parts) if starts_file else RECORD_START + next(parts)
    for part in parts:
        yield from split_at_headers(pending + RECORD_END)
        pending = RECORD_START + part
    yield from split_at_headers(pending)


def _rejoin_fragments(fragments: Iterator[bytes]) -> Iterator[bytes]:
    """Merge fragments if they add up to the first one's declared length; otherwise yield the first unchanged."""
    pushback: deque[bytes] = deque()

    def read_fragment() -> bytes | None:
        return pushback.popleft() if pushback else next(fragments, None)

    for first in iter(read_fragment, None):
        end = get_declared_end_offset(first)
        buffer = [first]
        n_bytes = len(first)
        while (
            n_bytes < end <= MAX_REJOINED_BYTES
            and (fragment := read_fragment()) is not None
        ):
            buffer.append(fragment)
            n_bytes += len(fragment)
        if (
            0 < end <= n_bytes
            and not buffer[-1][len(buffer[-1]) - (n_bytes - end) :].strip()
        ):
            yield b"".join(buffer)[:end] + RECORD_END
        else:
            pushback.extendleft(reversed(buffer[1:]))
            yield first
