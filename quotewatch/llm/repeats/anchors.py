"""Selects which suffixes to sort, skipping most of them without missing any repeat.

Each window of the text has an anchor: the position of its lowest-ranked k-gram (a minimizer). The choice depends
only on the window's bytes, so identical windows have their anchors at the same offset, and the suffixes that start
there sort together. Adjacent windows usually share an anchor, which leaves about two anchors per window length.
"""

import numpy as np

from quotewatch.llm.arrays import lengths_to_offsets

ANCHOR_BYTES = 32

HASH_MULTIPLIER = np.uint32(0x9E3779B1)
LAST_RANK = np.uint32(1 << 31)


def anchor_width(window_size: int) -> int:
    """Return the length in bytes of the k-grams from which a window's anchor is selected."""
    return min(ANCHOR_BYTES, (window_size + 1) // 2)


class AnchorFinder:
    """Finds the anchor of every window of ``window_size`` bytes.

    K-grams are ranked by hash, except that ``common_kgrams`` rank last. A line shared by a third of all documents
    therefore only anchors windows that contain nothing else, and those are duplicates, which are collapsed before
    the shuffle. The choice of common k-grams affects skew in the sort, but never its result.
    """

    def __init__(self, window_size: int, common_kgrams: bytes = b""):
        self.window = window_size
        self.width = anchor_width(window_size)
        hashes = self._hashes(np.frombuffer(common_kgrams, np.uint8))[:: self.width]
        self.is_common = np.zeros(32 << len(hashes).bit_length(), bool)
        self.is_common[hashes & (len(self.is_common) - 1)] = True

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Hash the k-gram starting at each position, doubling the hashed length in each step."""
        hashes, hashed_length = data * HASH_MULTIPLIER, 1
        while hashed_length < self.width:
            step = min(hashed_length, self.width - hashed_length)
            head = hashes[:-step]
            hashes = (
                (head ^ head >> 15) * HASH_MULTIPLIER + hashes[step:]
            ) * HASH_MULTIPLIER
            hashed_length = hashed_length + step
        return hashes ^ hashes >> 15

    def _of_windows(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor of the window starting at each position, breaking ties by leftmost position."""
        hashes = self._hashes(data)
        ranks = (
            hashes >> 1
            | self.is_common.take(hashes & (len(self.is_common) - 1)) * LAST_RANK
        )
        minima = ranks.astype(np.uint64) << 32 | np.arange(len(ranks), dtype=np.uint64)
        span = 1
        while (step := min(span, self.window - self.width + 1 - span)) > 0:
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return minima.astype(np.uint32)

    def stretches(self, data: bytes, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split concatenated texts into segments of consecutive windows that share an anchor.

        Each text must be at least one window long.

        Returns:
            Each segment's text index, and its start, anchor and end offsets in ``data``.
        """
        anchors = self._of_windows(np.frombuffer(data, np.uint8))
        offsets = lengths_to_offsets(lengths)
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - self.window + 1] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        ends = boundaries[1:] - 1 + self.window
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = ends <= offsets[text_indices + 1]
        return (
            text_indices[in_bounds],
            starts[in_bounds],
            anchors[starts[in_bounds]].astype(np.int64),
            ends[in_bounds],
        )
