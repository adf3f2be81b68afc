"""Sorted suffix runs: construction, front coding for the shuffle, merging and repeat detection."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quotewatch.llm.arrays import lengths_to_offsets, duplicate_mask
from quotewatch.llm.repeats.loser_tree import common_prefix, merge

# Per-suffix metadata: longest common prefix (LCP) length with the previous suffix, target bucket and start position.
# A suffix that represents several duplicates has the offset NO_OFFSET, since their spans are already recorded.
TAG_DTYPE = np.dtype(
    [("prefix", "<i4"), ("bucket", "<i8"), ("document", "V16"), ("offset", "<i8")]
)
NO_OFFSET = -1

SPAN_DTYPE = np.dtype([("document", "V16"), ("start", "<i8"), ("end", "<i8")])
ENCODED_SUFFIX_DTYPE = np.dtype(
    [("tag", TAG_DTYPE), ("context_bytes", "<i4"), ("tail_bytes", "<i4")]
)
HEADER_DTYPE = np.dtype([("n_suffixes", "<i8"), ("n_bytes", "<i8")])
COMPRESSION_LEVEL = 2


@dataclass(frozen=True)
class Run:
    """A sequence of suffixes that start at anchors.

    Attributes:
        suffixes: The bytes from each anchor to the end of the last window that it anchors.
        contexts: The bytes before each anchor, back to the start of the first window that it anchors.
        tags: One ``TAG_DTYPE`` record per suffix.
    """

    suffixes: list[bytes]
    contexts: list[bytes]
    tags: np.ndarray

    def __len__(self) -> int:
        return len(self.tags)

    @classmethod
    def joined(cls, runs: Sequence["Run"]) -> "Run":
        """Concatenate runs."""
        return cls(
            [suffix for run in runs for suffix in run.suffixes],
            [context for run in runs for context in run.contexts],
            np.frombuffer(b"".join(run.tags.tobytes() for run in runs), TAG_DTYPE),
        )

    @classmethod
    def merged(cls, runs: Sequence["Run"]) -> "Run":
        """Merge sorted runs into one."""
        merge_order = merge(
            [run.suffixes for run in runs],
            [run.tags["prefix"].tolist() for run in runs],
        )
        run_indices, positions, lcps = (
            np.array(list(merge_order), np.int64).reshape(-1, 3).T
        )
        return cls.joined(runs)._picked(
            lengths_to_offsets([len(run) for run in runs])[run_indices] + positions,
            lcps,
        )

    def _picked(self, indices: np.ndarray, lcps: Sequence[int]) -> "Run":
        tags = self.tags.take(indices)
        index_list = indices.tolist()
        tags["prefix"] = lcps
        return Run(
            [self.suffixes[i] for i in index_list],
            [self.contexts[i] for i in index_list],
            tags,
        )

    def sorted(self) -> "Run":
        """Sort the suffixes and compute their LCP lengths."""
        return self._picked(*_argsort_with_lcp(self.suffixes))

    def part(self, indices: np.ndarray) -> "Run":
        """Select the suffixes at ascending ``indices``. The LCP of two suffixes is the minimum LCP between them."""
        min_lcps = np.minimum.reduceat(
            self.tags["prefix"][: indices[-1] + 1], indices[:-1] + 1
        )
        return self._picked(indices, np.concatenate([[0], min_lcps]))

    def without_copies(self) -> tuple["Run", np.ndarray]:
        """Deduplicate by suffix and context, returning the new run and the spans of all duplicated entries."""
        segment_ids: dict[tuple[bytes, bytes], int] = {}
        ids = np.array(
            [
                segment_ids.setdefault(segment, len(segment_ids))
                for segment in zip(self.suffixes, self.contexts)
            ]
        )
        is_duplicate = np.bincount(ids)[ids] > 1
        first_indices = np.flatnonzero(~duplicate_mask(ids))
        bytes_before, bytes_after = (
            np.fromiter(map(len, texts), np.int64, len(self))
            for texts in (self.contexts, self.suffixes)
        )
        deduplicated = self.part(first_indices)
        deduplicated.tags["offset"][is_duplicate[first_indices]] = NO_OFFSET
        return deduplicated, _build_anchor_spans(
            self.tags[is_duplicate],
            bytes_before[is_duplicate],
            bytes_after[is_duplicate],
        )

    def repeated_spans(self, window: int, anchor_width: int) -> np.ndarray:
        """Return spans covering the windows that occur more than once in this sorted run.

        Two windows that start ``lookback`` bytes before their anchors are equal if the suffixes share the rest of
        the window and the contexts share their last ``lookback`` bytes. Each condition splits a sorted order into
        equivalence classes wherever the LCP is too short, so a window repeats if its pair of classes does. This
        avoids enumerating pairs of windows.
        """
        matches_previous = self.tags["prefix"] >= anchor_width
        if not matches_previous.any():
            return np.empty(0, SPAN_DTYPE)
        run = self.part(
            np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
        )
        context_order, context_lcps = _argsort_with_lcp(
            [context[::-1] for context in run.contexts]
        )
        context_rank = np.argsort(context_order)
        suffix_lcps = run.tags["prefix"].copy()
        bytes_before, bytes_after = np.zeros((2, len(run)), np.int64)
        for lookback in range(window - anchor_width + 1):
            classes = (
                np.cumsum(suffix_lcps < window - lookback) << 32
                | np.cumsum(context_lcps < lookback)[context_rank]
            )
            order = np.argsort(classes, kind="stable")
            ties = np.flatnonzero(np.diff(classes[order]) == 0)
            repeated = order[np.concatenate([ties, ties + 1])]
            bytes_before[repeated], bytes_after[repeated] = lookback, np.maximum(
                bytes_after[repeated], window - lookback
            )
        has_repeat = bytes_after > 0
        return _build_anchor_spans(
            run.tags[has_repeat], bytes_before[has_repeat], bytes_after[has_repeat]
        )

    def encode(self) -> bytes:
        """Front-code the run, omitting the prefix each suffix shares with the previous one, and compress it."""
        tails = [
            suffix[lcp:]
            for suffix, lcp in zip(self.suffixes, self.tags["prefix"].tolist())
        ]
        records = np.empty(len(self), ENCODED_SUFFIX_DTYPE)
        records["tag"], records["context_bytes"] = self.tags, list(
            map(len, self.contexts)
        )
        records["tail_bytes"] = list(map(len, tails))
        body = b"".join([records.tobytes(), *self.contexts, *tails])
        header = np.array((len(self), len(body)), HEADER_DTYPE).tobytes()
        return header + pa.Codec("zstd", COMPRESSION_LEVEL).compress(body, asbytes=True)

    @classmethod
    def decode(cls, encoded: bytes) -> "Run":
        """Deserialize a run produced by ``encode``."""
        n_suffixes, n_bytes = np.frombuffer(encoded, HEADER_DTYPE, 1)[0].tolist()
        body = pa.decompress(
            encoded[HEADER_DTYPE.itemsize :], n_bytes, "zstd", asbytes=True
        )
        records = np.frombuffer(body, ENCODED_SUFFIX_DTYPE, n_suffixes)
        offsets = (
            records.nbytes
            + lengths_to_offsets(
                np.concatenate([records["context_bytes"], records["tail_bytes"]])
            )
        ).tolist()
        texts = [body[start:end] for start, end in zip(offsets, offsets[1:])]
        suffixes = [b""]
        for lcp, tail in zip(records["tag"]["prefix"].tolist(), texts[n_suffixes:]):
            suffixes.append(suffixes[-1][:lcp] + tail)
        return cls(suffixes[1:], texts[:n_suffixes], records["tag"].copy())


def _argsort_with_lcp(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``texts`` and the LCP length of each sorted string with the previous one."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    sorted_texts = [texts[i] for i in order]
    return np.array(order), np.array(
        [0, *map(common_prefix, sorted_texts, sorted_texts[1:])]
    )


def _build_anchor_spans(
    tags: np.ndarray, bytes_before: np.ndarray, bytes_after: np.ndarray
) -> np.ndarray:
    """Build spans of the given extent around each anchor, merging consecutive spans that overlap or touch."""
    has_offset = tags["offset"] != NO_OFFSET
    documents = tags["document"][has_offset]
    starts = (tags["offset"] - bytes_before)[has_offset]
    ends = (tags["offset"] + bytes_after)[has_offset]
    is_group_start = np.ones(len(documents), bool)
    is_group_start[1:] = (
        (documents[1:] != documents[:-1])
        | (starts[1:] > ends[:-1])
        | (ends[1:] < starts[:-1])
    )
    group_starts = np.flatnonzero(is_group_start)
    spans = np.empty(len(group_starts), SPAN_DTYPE)
    spans["document"] = documents[group_starts]
    spans["start"], spans["end"] = np.minimum.reduceat(
        starts, group_starts
    ), np.maximum.reduceat(ends, group_starts)
    return spans
