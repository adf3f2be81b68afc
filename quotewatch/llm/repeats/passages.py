"""Finds passages of a given word count that occur in more than one document, regardless of their byte length.

As in the suffix sort, each window is anchored at its minimizer (here the short n-gram with the lowest hash), and
consecutive windows with the same anchor form a segment. A segment with a unique anchor has no matches, and one that
also occurs in another document matches in full. Individual windows are shuffled only for anchors with several
distinct segments.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    dense_ids,
    mix64,
    pair_ids,
    duplicate_mask,
)
from quotewatch.llm.frames import shuffle_join, with_arrow_columns
from quotewatch.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts
from quotewatch.session import checkpoint

ANCHOR_WORDS = 13

GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))

# Passages of a text and their byte ranges. is_new marks the first occurrence of each word sequence in that text.
PASSAGES_SCHEMA = "anchor array<bigint>, hash array<bigint>, start array<int>, end array<int>, is_new array<boolean>"


def shared_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return possibly overlapping spans covering all ``width``-word windows found in multiple rows of ``texts``."""
    segments = _checkpoint_passages(
        with_arrow_columns(
            texts, partial(_extract_segments, width), PASSAGES_SCHEMA, F.col("data")
        )
    )
    candidates = checkpoint(_filter_repeated_keys(segments, "anchor", segments))
    shared_segments = _filter_repeated_keys(
        candidates, "hash", candidates.filter("is_new")
    )

    # Two representative documents per segment are enough: at least one of them differs from any given document.
    representatives = F.array(F.min("document"), F.max("document")).alias("holders")
    distinct_segments = checkpoint(
        candidates.groupBy("anchor", "hash").agg(representatives)
    )
    ambiguous_anchors = _filter_repeated_keys(
        distinct_segments, "anchor", distinct_segments
    ).select("anchor", F.explode("holders").alias("document"))
    candidate_texts = shuffle_join(
        texts,
        ambiguous_anchors.groupBy("document").agg(
            F.collect_set("anchor").alias("wanted")
        ),
        "document",
    )
    windows = _checkpoint_passages(
        with_arrow_columns(
            candidate_texts,
            partial(_extract_matching_windows, width),
            PASSAGES_SCHEMA,
            F.col("data"),
            F.col("wanted"),
        )
    )
    shared_windows = _filter_repeated_keys(windows, "hash", windows.filter("is_new"))
    return shared_segments.unionByName(shared_windows).select(
        "document", F.col("start").cast("bigint"), F.col("end").cast("bigint")
    )


def _checkpoint_passages(df: DataFrame) -> DataFrame:
    """Checkpoint the ``PASSAGES_SCHEMA`` columns as compact arrays, then explode them to one row per passage."""
    checkpointed = checkpoint(df.drop("data", "wanted"))
    return checkpointed.select(
        "document", F.inline(F.arrays_zip(*checkpointed.drop("document").columns))
    )


def _filter_repeated_keys(
    df: DataFrame, key: str, reference_df: DataFrame
) -> DataFrame:
    """Keep the rows of ``df`` whose ``key`` occurs more than once in ``reference_df``."""
    return shuffle_join(
        df,
        checkpoint(reference_df.groupBy(key).count().filter("count > 1").select(key)),
        key,
        "left_semi",
    )


class _AnchoredWindows:
    """Sliding windows of ``width`` words, each with its ``first`` word index, ``text`` index and ``anchor`` hash."""

    def __init__(self, texts: pa.Array, width: int):
        self.words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
        self.width = width
        self.first = self.words.window_starts(width, width)
        self.text = self.words.text_of[self.first]
        powers, self.inverses = (
            np.cumprod(np.full(len(self.words), base))
            for base in (GOLDEN_RATIO_64, GOLDEN_INVERSE)
        )
        self.sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.words.hashes() * powers)]
        )

        ngram_size = min(ANCHOR_WORDS, (width + 1) // 2)
        ngram_starts = np.arange(len(self.words) - ngram_size + 1)
        min_hashes = self._hashes(ngram_starts, ngram_starts + ngram_size)
        n_covered = 1
        while (step := min(n_covered, width - ngram_size + 1 - n_covered)) > 0:
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        self.anchor = min_hashes[self.first]

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute position-independent rolling hashes of half-open word ranges."""
        return mix64(
            (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        ).view(np.int64)

    def passages(self, first: np.ndarray, last: np.ndarray) -> dict[str, pa.Array]:
        """Build ``PASSAGES_SCHEMA`` columns for the passages from each ``first`` through each ``last`` window."""
        text_indices = self.text[first]
        starts = self.first[first]
        ends = self.first[last] + self.width
        hashes = self._hashes(starts, ends)
        text_offsets = self.words.text_starts[text_indices]
        columns = {
            "anchor": self.anchor[first],
            "hash": hashes,
            "start": (self.words.starts[starts] - text_offsets).astype(np.int32),
            "end": (self.words.ends[ends - 1] - text_offsets).astype(np.int32),
            "is_new": ~duplicate_mask(pair_ids(text_indices, dense_ids(hashes))),
        }
        list_offsets = np.searchsorted(starts, self.words.bounds).astype(np.int32)
        return {
            name: pa.ListArray.from_arrays(list_offsets, values)
            for name, values in columns.items()
        }


def _extract_segments(width: int, texts: pa.Array) -> dict[str, pa.Array]:
    """Extract all segments of each text. Single-word windows do not overlap, so each forms its own segment."""
    windows = _AnchoredWindows(texts, width)
    is_boundary = np.ones(len(windows.text) + 1, bool)
    is_boundary[1:-1] = (windows.text[1:] != windows.text[:-1]) | (
        windows.anchor[1:] != windows.anchor[:-1]
    )
    boundaries = np.flatnonzero(is_boundary | (width == 1))
    return windows.passages(boundaries[:-1], boundaries[1:] - 1)


def _extract_matching_windows(
    width: int, texts: pa.Array, wanted: pa.Array
) -> dict[str, pa.Array]:
    """Extract the windows of each text whose anchor is in that text's ``wanted`` list."""
    windows = _AnchoredWindows(texts, width)
    text_indices = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
    # Anchors are hashes, so adding the text index gives a composite key; a collision only adds a harmless window.
    matches = np.flatnonzero(
        np.isin(
            windows.anchor + windows.text,
            wanted.flatten().to_numpy() + text_indices,
            kind="sort",
        )
    )
    return windows.passages(matches, matches)
