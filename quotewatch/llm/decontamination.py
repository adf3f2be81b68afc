"""Detect benchmark passages in training documents and remove the matching spans or documents.

The benchmark's word n-grams (windows) are hashed and broadcast, so the corpus is never shuffled. Each task looks
up the hash of every n-gram in its documents and verifies matches word by word to rule out hash collisions.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.arrays import list_column
from quotewatch.functions.names import column, quoted
from quotewatch.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    range_coverage_mask,
    concat_ranges,
    window_hashes,
    window_ids,
)
from quotewatch.llm.frames import broadcast_model, text_or_empty, with_arrow_columns
from quotewatch.llm.spans import SPANS_TYPE, remove_span_bytes, empty_spans
from quotewatch.llm.words import ALPHANUMERIC_LOWER_TRANSLATION, TokenizedTexts
from quotewatch.session import checkpoint

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Approximate benchmark bytes indexed per broadcast. Larger benchmarks are sharded, with one corpus pass per shard.
SHARD_BYTES = 16 << 20

HITS_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
)


class _Windows:
    """Index of the distinct benchmark n-grams of one width: their hashes, start positions and source items."""

    def __init__(
        self, words: TokenizedTexts, starts: np.ndarray, width: int, hashes: np.ndarray
    ):
        _, first_idx, ngram_ids = np.unique(
            window_ids(words.ids, width)[starts], return_index=True, return_inverse=True
        )
        self.first_word = starts[first_idx]
        self.index = HashIndex(hashes[self.first_word])
        postings = np.unique(ngram_ids << 32 | words.text_of[starts])
        self.items = postings.astype(np.uint32)
        self.item_bounds = lengths_to_offsets(np.bincount(postings >> 32))

    def items_by_text(
        self, texts: np.ndarray, ngram_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each distinct text index with the items containing any of its n-grams. ``texts`` must be ascending."""
        text_indices, group_starts = np.unique(texts, return_index=True)
        for text_idx, matched_ids in zip(
            text_indices.tolist(), np.split(ngram_ids, group_starts[1:])
        ):
            matched_ids = np.unique(matched_ids)
            starts = self.item_bounds[matched_ids]
            yield text_idx, np.unique(
                self.items[
                    concat_ranges(starts, self.item_bounds[matched_ids + 1] - starts)
                ]
            )


class BenchmarkIndex:
    """Index of the normalised n-grams in a set of benchmark items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = TokenizedTexts(
            items["text"].combine_chunks(), ALPHANUMERIC_LOWER_TRANSLATION
        )
        self.words = words.values
        self.item_ids = items["item_id"].to_pylist()
        self.window_words = window_words
        self.by_width = {
            width: _Windows(words, starts, width, hashes)
            for width, hashes in window_hashes(words.hashes(), window_words)
            if len(starts := words.window_starts(width, window_words))
        }

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each width with the start positions and n-gram ids of its verified matches in ``words``."""
        for width, hashes in window_hashes(words.hashes(), self.window_words):
            if (ngrams := self.by_width.get(width)) is None:
                continue
            starts, ngram_ids = ngrams.index.find(hashes)
            if len(starts):
                is_match = words.remaining[starts] >= width
                for offset in range(width):
                    expected = self.words.take(ngrams.first_word[ngram_ids] + offset)
                    is_match &= pc.equal(
                        words.values.take(starts + offset), expected
                    ).to_numpy(zero_copy_only=False)
                yield width, starts[is_match], ngram_ids[is_match]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Flag every document word covered by a matching benchmark n-gram.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Null or empty
    text in either table has no words, and an empty benchmark matches nothing. Items are deduplicated. An item
    with a null id still produces matches but is omitted from ``item_ids``.

    Args:
        docs: Documents to scan.
        benchmark: Benchmark items, with ``item_id`` and ``text`` columns.
        window_words: Number of words per n-gram. A shorter item is treated as a single n-gram.
        threshold_percent: Minimum percentage of matched words for a document to be flagged as contaminated.
        text_column: Name of the text column in ``docs``.
        shard_bytes: Approximate benchmark bytes per broadcast. Does not affect the results.

    Returns:
        ``docs`` with ``n_words``, ``n_hit``, ``hit_spans`` (byte ranges of consecutive matched words),
        ``item_ids`` (sorted as strings) and ``contaminated``.
    """
    hits_df = docs.withColumns(
        {"hit_spans": empty_spans(), "item_ids": F.array().cast("array<string>")}
    )
    for shard_idx, shard in enumerate(_iter_benchmark_shards(benchmark, shard_bytes)):
        scan = partial(
            _mark_hits,
            broadcast_model(docs.sparkSession, BenchmarkIndex(shard, window_words)),
        )
        previous_df = checkpoint(hits_df) if shard_idx else hits_df
        hits_df = with_arrow_columns(
            previous_df,
            scan,
            HITS_SCHEMA,
            text_or_empty(text_column),
            F.col("hit_spans"),
            F.col("item_ids"),
        )
    n_hit = F.col("n_hit")
    return hits_df.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= threshold_percent * F.col("n_words")),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATED_PERCENT,
    text_column: str = "text",
) -> DataFrame:
    """Remove the contamination detected by ``find_contamination``, returning the same columns as ``docs``.

    Set ``remove`` to ``documents`` to drop contaminated documents, ``spans`` to remove matched spans from every
    document, or ``both``. Text without matches, including null text, is left unchanged.
    """
    if remove not in ("documents", "spans", "both"):
        raise ValueError(f"Cannot remove {remove!r}; choose documents, spans or both.")
    packed_df = docs.select(
        F.struct("*").alias("row"), column(text_column).alias("text")
    )
    hits_df = find_contamination(packed_df, benchmark, window_words, threshold_percent)
    row = F.col("row")
    if remove != "spans":
        hits_df = hits_df.filter(~F.col("contaminated"))
    if remove != "documents":
        cleaned_text = remove_span_bytes(F.col("text"), F.col("hit_spans")).cast(
            "string"
        )
        row = F.when(
            F.col("n_hit") > 0, row.withField(quoted(text_column), cleaned_text)
        ).otherwise(row)
    return hits_df.select(row.alias("row")).select("row.*")


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[pa.Table]:
    """Collect the benchmark in shards of about ``shard_bytes``. An empty benchmark yields one empty shard."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty("text").alias("text")
    ).distinct()
    n_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(n_bytes / shard_bytes)
    for shard_idx in range(n_shards):
        yield items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_idx
        ).toArrow()


def _mark_hits(
    shared: Broadcast, texts: pa.Array, known_spans: pa.Array, known_items: pa.Array
) -> dict:
    """Match ``texts`` against one benchmark shard and merge the hits with those from previous shards."""
    index = shared.value
    words = TokenizedTexts(texts, ALPHANUMERIC_LOWER_TRANSLATION)
    offsets = np.repeat(words.text_starts, known_spans.value_lengths().to_numpy())
    known_bounds = [
        np.searchsorted(words.starts, offsets + bound.to_numpy())
        for bound in known_spans.flatten().flatten()
    ]
    hit_mask = range_coverage_mask(len(words), *known_bounds)
    item_ids = [set(ids) for ids in known_items.to_pylist()]
    for width, starts, ngram_ids in index.occurrences(words):
        hit_mask |= range_coverage_mask(len(words), starts, starts + width)
        for text_idx, item_indices in index.by_width[width].items_by_text(
            words.text_of[starts], ngram_ids
        ):
            item_ids[text_idx].update(
                index.item_ids[item_idx] for item_idx in item_indices.tolist()
            )
    return {
        "n_words": words.counts,
        "n_hit": words.per_text(hit_mask),
        "hit_spans": _runs_as_spans(words, hit_mask),
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
    }


def _runs_as_spans(words: TokenizedTexts, hit_mask: np.ndarray) -> pa.Array:
    """Return the byte ranges of consecutive matched words in each text."""
    run_continues = hit_mask & np.roll(hit_mask, -1) & (words.remaining > 1)
    is_start = hit_mask & ~np.roll(run_continues, 1)
    is_end = hit_mask & ~run_continues
    span_counts = words.per_text(is_start)
    offsets = np.repeat(words.text_starts, span_counts)
    spans = pa.StructArray.from_arrays(
        [words.starts[is_start] - offsets, words.ends[is_end] - offsets],
        ["start", "end"],
    )
    return list_column(spans, span_counts)
