"""Distributed suffix sort on Spark (based on Bingmann, Sanders and Schimek, 2020).

Each task sorts the anchored suffixes of its documents into runs of bounded size and partitions every run by bucket.
Suffixes with the same leading bytes share a bucket. The front-coded parts are shuffled, and a loser tree merges
each bucket into a slice of the suffix array, whose longest common prefixes (LCPs) identify the repeats. If there are
more buckets than the fan-out allows, the shuffle runs in several levels, each resolving one digit of the bucket ID.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from quotewatch.detectors.arrays import positions_by_label
from quotewatch.functions.names import column, quoted
from quotewatch.llm.arrays import binary_array, lengths_to_offsets
from quotewatch.llm.frames import (
    content_key,
    broadcast_model,
    shuffle_join,
    shuffle_partitions,
    unused_column_name,
    text_or_empty,
)
from quotewatch.llm.repeats.anchors import AnchorFinder, anchor_width
from quotewatch.llm.repeats.passages import shared_spans
from quotewatch.llm.repeats.runs import SPAN_DTYPE, TAG_DTYPE, Run
from quotewatch.llm.spans import remove_span_bytes, merged, empty_spans
from quotewatch.session import checkpoint, checkpoint_measured, settings_applied

MIN_REPEAT_BYTES = 400

# Each search ends in a checkpoint, so Spark can free its shuffle files before the next step writes its own.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

PARTS_SCHEMA = "slot int, run binary, settled binary"
SPAN_ROWS_SCHEMA = "document binary, start bigint, end bigint"


@dataclass(frozen=True)
class SortLayout:
    """Tuning parameters for the sort. They do not affect the results.

    Attributes:
        block_bytes: Bytes of text scanned for anchors at a time; longer texts are read in overlapping blocks.
        run_suffixes: Number of suffixes a task sorts at a time. A bucket gets about half as many.
        fan_out: Maximum number of parts a run is split into per shuffle.
        most_tasks: Maximum number of merge tasks. With more buckets than this, a task merges several sequentially.
        probe_spacing: Sampling interval, in bytes, used to find frequent strings.
        common_probes: Minimum sample count for a string to be considered frequent.
        most_common: Maximum number of frequent strings. The minimum count doubles until this limit is met.
    """

    block_bytes: int = 1 << 16
    run_suffixes: int = 50_000
    fan_out: int = 256
    most_tasks: int = 500_000
    probe_spacing: int = 512
    common_probes: int = 3
    most_common: int = 500_000


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    layout: SortLayout = SortLayout(),
    shared_words: int | None = None,
) -> DataFrame:
    """Find all bytes covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes, with null treated as empty. A match never crosses documents but may overlap
    itself, and all its occurrences are marked. Every row is a separate document regardless of its ID, so duplicate
    rows of at least ``min_bytes`` are marked in full. ``docs`` is read more than once and must be deterministic.

    A passage of many short words can be shorter than ``min_bytes``. If ``shared_words`` is set, word n-grams of that
    length that also occur in another document are reported too, but not removed. Words are split on ASCII
    whitespace, are case-sensitive, and are compared by 64-bit hashes.

    Returns:
        ``docs`` with ``n_bytes``, ``repeated_spans`` (the merged marked byte ranges), ``n_removed`` and
        ``kept_bytes`` (the remaining bytes, which may contain partial characters). If ``shared_words`` is set, also
        ``shared_spans`` (the merged byte ranges of the shared passages) and ``n_shared_bytes``.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must have at least one byte.")
    if shared_words is not None and shared_words < 1:
        raise ValueError("A shared passage must have at least one word.")
    text = text_or_empty(text_column)
    key_column = unused_column_name(docs, "key")
    spans_column = unused_column_name(docs, "found")
    doc_key = content_key(column(id_column), text)
    keyed_text = doc_key.alias("document"), text.cast("binary").alias("data")
    texts = docs.filter(F.octet_length(text) >= min_bytes).select(*keyed_text)
    n_bytes = F.octet_length(text).cast("bigint")
    kept_bytes = remove_span_bytes(text, F.col("repeated_spans"))
    output_columns = {
        "n_bytes": n_bytes,
        "n_removed": _total_span_bytes("repeated_spans"),
        "kept_bytes": kept_bytes,
    }
    with settings_applied(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        spans_by_name = {
            "repeated_spans": _checkpoint_merged_spans(
                _find_repeated_spans(texts, min_bytes, layout)
            )
        }
        if shared_words is not None:
            spans_by_name["shared_spans"] = _checkpoint_merged_spans(
                shared_spans(docs.select(*keyed_text), shared_words)
            )
            output_columns["n_shared_bytes"] = _total_span_bytes("shared_spans")
    annotated = docs.withColumn(key_column, doc_key)
    for name, spans in spans_by_name.items():
        joined = shuffle_join(
            annotated, spans.toDF(key_column, spans_column), key_column, "left"
        )
        annotated = joined.withColumn(
            name, F.coalesce(spans_column, empty_spans())
        ).drop(spans_column)
    return annotated.drop(key_column).withColumns(output_columns)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the bytes marked by ``find_repeats`` from each text, keeping the same columns as ``docs``.

    Partially removed characters become U+FFFD. A null text stays null.
    """
    packed = docs.select(
        F.struct("*").alias("row"),
        column(id_column).alias("id"),
        column(text_column).alias("text"),
    )
    row = F.col("row").withField(quoted(text_column), kept_text())
    return (
        find_repeats(packed, min_bytes, "id").select(row.alias("row")).select("row.*")
    )


def kept_text(text_column: str = "text") -> Column:
    """Decode ``kept_bytes`` from ``find_repeats`` as valid UTF-8, or return null if the original text is null."""
    return F.when(
        column(text_column).isNotNull(),
        F.make_valid_utf8(F.col("kept_bytes").cast("string")),
    )


def _checkpoint_merged_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans per document and checkpoint the result."""
    spans_by_doc = spans.groupBy("document").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return checkpoint(spans_by_doc.withColumn("spans", merged(F.col("spans"))))


def _total_span_bytes(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, layout: SortLayout
) -> DataFrame:
    """Sort the suffixes of ``texts`` and return possibly overlapping spans that cover all repeated windows."""
    spark = texts.sparkSession
    width = anchor_width(window)
    n_suffixes = (
        2 * (texts.agg(F.sum(F.length("data"))).first()[0] or 0) / (window - width + 2)
    )
    target_buckets = max(
        2, shuffle_partitions(spark), 2 * n_suffixes / layout.run_suffixes
    )
    n_levels = math.ceil(math.log(target_buckets, layout.fan_out))
    radix = math.ceil(target_buckets ** (1 / n_levels))
    n_buckets = radix**n_levels
    n_tasks = min(n_buckets, layout.most_tasks)

    def shuffle_by_slot(parts: DataFrame) -> GroupedData:
        return parts.repartitionById(n_tasks, "slot").groupBy("slot")

    broadcast_finder = broadcast_model(
        spark, AnchorFinder(window, _find_frequent_strings(texts, width, layout))
    )
    sort_initial_runs = partial(
        _sort_runs, broadcast_finder, layout, n_buckets, n_buckets // radix
    )
    # Sort the input so that a retried task produces the same runs as the original attempt.
    parts = texts.sortWithinPartitions("document").mapInArrow(
        sort_initial_runs, PARTS_SCHEMA
    )
    for level in range(n_levels - 2, -1, -1):
        parts = shuffle_by_slot(parts).applyInArrow(
            _make_merge_partition_step(radix**level), PARTS_SCHEMA
        )
    return shuffle_by_slot(parts).applyInArrow(
        _make_merge_scan_step(window), SPAN_ROWS_SCHEMA
    )


def _find_frequent_strings(texts: DataFrame, width: int, layout: SortLayout) -> bytes:
    """Sample evenly spaced substrings from all texts and return the most frequent ones, concatenated."""
    first_start = (
        F.pmod(F.xxhash64("data"), F.lit(layout.probe_spacing)).cast("int") + 1
    )
    probe_ranges = texts.select(
        "data", first_start.alias("first"), (F.length("data") - width + 1).alias("last")
    )
    starts = F.when(
        F.col("first") <= F.col("last"),
        F.sequence("first", "last", F.lit(layout.probe_spacing)),
    )
    probes = probe_ranges.select("data", F.explode(starts).alias("start"))
    counts = probes.groupBy(
        F.substring("data", F.col("start"), width).alias("probe")
    ).count()
    min_count = layout.common_probes
    while True:
        counts, metrics = checkpoint_measured(
            counts.filter(F.col("count") >= min_count)
        )
        if metrics["rows"] <= layout.most_common:
            return b"".join(counts.toArrow()["probe"].to_pylist())
        min_count *= 2


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], window: int, size: int
) -> Iterator[list[tuple[bytes, int, bytes]]]:
    """Yield lists of (document, offset, bytes) of about ``size`` bytes each, covering every window exactly once."""
    block, n_bytes = [], 0
    for batch in batches:
        for document, value in zip(batch["document"].to_pylist(), batch["data"]):
            data = value.as_py()
            for offset in range(0, len(data) - window + 1, size):
                block.append(
                    (document, offset, data[offset : offset + size + window - 1])
                )
                n_bytes += len(block[-1][2])
                if n_bytes >= size:
                    yield block
                    block, n_bytes = [], 0
    if block:
        yield block


def _build_anchored_suffixes(
    block: list[tuple[bytes, int, bytes]], finder: AnchorFinder, n_buckets: int
) -> Run:
    documents, offsets, texts = zip(*block)
    data = b"".join(texts)
    lengths = np.array([len(text) for text in texts])
    text_indices, starts, anchors, ends = finder.stretches(data, lengths)
    suffixes = [data[start:end] for start, end in zip(anchors.tolist(), ends.tolist())]
    tags = np.zeros(len(suffixes), TAG_DTYPE)
    tags["bucket"] = [
        zlib.crc32(suffix[: finder.width]) % n_buckets for suffix in suffixes
    ]
    tags["document"] = np.frombuffer(b"".join(documents), TAG_DTYPE["document"])[
        text_indices
    ]
    tags["offset"] = (
        anchors + (offsets - lengths_to_offsets(lengths)[:-1])[text_indices]
    )
    return Run(
        suffixes,
        [data[start:end] for start, end in zip(starts.tolist(), anchors.tolist())],
        tags,
    )


def _sort_runs(
    shared: Broadcast,
    layout: SortLayout,
    n_buckets: int,
    unsettled: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build sorted runs from a task's texts and partition them for the first shuffle."""

    def sort_and_partition(pending: list[Run]) -> list[pa.RecordBatch]:
        run, resolved_spans = Run.joined(pending).without_copies()
        return _partition_run(
            run.sorted(), resolved_spans, zlib.crc32(run.tags.tobytes()), unsettled
        ).to_batches()

    pending, n_suffixes = [], 0
    for block in _iter_blocks(batches, shared.value.window, layout.block_bytes):
        pending.append(_build_anchored_suffixes(block, shared.value, n_buckets))
        n_suffixes += len(pending[-1])
        if n_suffixes >= layout.run_suffixes:
            yield from sort_and_partition(pending)
            pending, n_suffixes = [], 0
    if pending:
        yield from sort_and_partition(pending)


def _partition_run(
    run: Run, resolved_spans: np.ndarray, source_slot: int, unsettled: int
) -> pa.Table:
    """Partition a run by destination slot and distribute the spans found so far evenly across the parts.

    A destination slot takes its leading digits from the bucket and the rest from ``source_slot % unsettled``.
    """
    slots = run.tags["bucket"] // unsettled * unsettled + source_slot % unsettled
    indices_by_slot = positions_by_label(slots)
    return pa.table(
        {
            "slot": slots[[indices[0] for indices in indices_by_slot]].astype(np.int32),
            "run": [run.part(indices).encode() for indices in indices_by_slot],
            "settled": [
                spans.tobytes()
                for spans in np.array_split(resolved_spans, len(indices_by_slot))
            ],
        }
    )


def _merge_parts(parts: pa.Table) -> tuple[Run, np.ndarray]:
    """Merge the parts of one slot and return the deduplicated run and all spans found so far.

    Both results are independent of the shuffle fetch order.
    """
    encoded_runs, encoded_spans = (
        sorted(parts[name].to_pylist()) for name in ("run", "settled")
    )
    run, duplicate_spans = Run.merged(
        [Run.decode(part) for part in encoded_runs]
    ).without_copies()
    return run, np.concatenate(
        [np.frombuffer(b"".join(encoded_spans), SPAN_DTYPE), duplicate_spans]
    )


def _make_merge_partition_step(unsettled: int) -> Callable[[pa.Table], pa.Table]:
    return lambda parts: _partition_run(
        *_merge_parts(parts), parts["slot"][0].as_py(), unsettled
    )


def _make_merge_scan_step(window: int) -> Callable[[pa.Table], pa.Table]:
    def merge_and_scan(parts: pa.Table) -> pa.Table:
        run, resolved_spans = _merge_parts(parts)
        spans = np.concatenate(
            [resolved_spans, run.repeated_spans(window, anchor_width(window))]
        )
        documents = binary_array(
            spans["document"].tobytes(),
            SPAN_DTYPE["document"].itemsize * np.arange(len(spans) + 1),
        )
        return pa.table(
            {
                "document": documents.cast(pa.binary()),
                "start": spans["start"],
                "end": spans["end"],
            }
        )

    return merge_and_scan
