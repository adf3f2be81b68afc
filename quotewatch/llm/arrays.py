"""Executor-side NumPy helpers for ragged arrays, hashing and dictionary encoding, shared by several operators."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def range_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets; the inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dense_ids(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based ids, in order of first appearance."""
    if isinstance(values, np.ndarray):
        return pd.factorize(mix64(values.view(np.uint64)))[0]
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def pair_ids(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Assign a dense id to each distinct element-wise pair from two arrays of dense ids."""
    return dense_ids(left_ids << 32 | right_ids)


def duplicate_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the duplicates in an array of dense ids, excluding first occurrences."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) == 0


def window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Assign an id to each sliding window of ``width`` ids. Windows share an id if and only if they are equal."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        ids = pair_ids(ids[:-step], ids[step:])
        current_width = current_width + step
    return ids


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ values >> np.uint64(30)) * MIX_MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * MIX_MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def window_hashes(
    hashes: np.ndarray, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width from 1 to ``max_width`` with the rolling hash of the window starting at each position."""
    rolling_hashes = hashes
    for width in range(1, max_width + 1):
        yield width, rolling_hashes
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + hashes[width:]


class HashIndex:
    """A static index of 64-bit hashes, with a prefilter on their leading bits that rejects most misses early."""

    def __init__(self, hashes: np.ndarray):
        self.order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[self.order]
        n_bits = min(len(hashes).bit_length() + 7, 25)
        self.shift = np.uint64(64 - n_bits)
        self.occupied = np.zeros(1 << n_bits, bool)
        self.occupied[self.hashes >> self.shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``probes`` and into the original hash array for every matching pair."""
        candidates = np.flatnonzero(
            self.occupied[(probes >> self.shift).view(np.int64)]
        )
        starts = np.searchsorted(self.hashes, probes[candidates])
        counts = np.searchsorted(self.hashes, probes[candidates], "right") - starts
        return np.repeat(candidates, counts), self.order[concat_ranges(starts, counts)]
