"""Shingle sets and their circulant MinHash signatures (Li and Li, 2022).

Classic MinHash needs one permutation per coordinate. Circulant MinHash needs only two: the first maps shingles to
positions on a ring, and the second, shifted by one position per coordinate, ranks those positions. A shingle's
values across all coordinates are therefore one contiguous slice of a single array.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from quotewatch.detectors.arrays import list_column
from quotewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    window_hashes,
)
from quotewatch.llm.words import WHITESPACE_LOWER_TRANSLATION, TokenizedTexts

RING_SIZE = 1 << 20
BLOCK_SHINGLES = 512

SKETCH_SCHEMA = (
    "n_shingles bigint, set_sum bigint, set_check bigint, buckets array<bigint>"
)


@dataclass(frozen=True)
class MinHash:
    """Settings for the near-duplicate similarity threshold and the LSH candidate search.

    Attributes:
        shingle_words: Number of words per shingle. A shorter non-empty text forms a single shingle.
        percent: Minimum Jaccard similarity for two sets to match, in percent.
        n_coordinates: Signature length.
        miss_chance: Target false negative rate. Bands are as wide as possible while a pair exactly at ``percent``
            shares no band with at most this probability. More similar pairs are missed far less often.
        seed: Seed for the two permutations.
    """

    shingle_words: int = 5
    percent: int = 80
    n_coordinates: int = 192
    miss_chance: float = 1e-6
    seed: int = 42

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.n_coordinates < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Shingles and signatures must not be empty, and the similarity is 1 to 100 percent."
            )

    @property
    def band_width(self) -> int:
        """The number of coordinates in a band."""
        n = self.n_coordinates
        similarity = self.percent / 100
        return max(
            (
                w
                for w in range(1, n + 1)
                if (1 - similarity**w) ** (n // w) <= self.miss_chance
            ),
            default=1,
        )

    def links(self, overlap, left_size, right_size):
        """Return whether this overlap and these set sizes meet the threshold. Accepts scalars, arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * (left_size + right_size)


class Sketcher:
    """Computes MinHash sketches within a task. Each worker lazily generates the same two permutations."""

    def __init__(self, settings: MinHash):
        self.settings = settings

    def _permutation(self, index: int) -> np.ndarray:
        start = (2 * self.settings.seed + index) * RING_SIZE
        return np.argsort(
            mix64(
                np.arange(start, start + RING_SIZE).astype(np.uint64) * GOLDEN_RATIO_64
            )
        ).astype(np.int32)

    @cached_property
    def scatter(self) -> np.ndarray:
        """The first permutation, which maps shingles to ring positions."""
        return self._permutation(0)

    @cached_property
    def shifted_ranks(self) -> np.ndarray:
        """The rank of each ring position under every shift of the second permutation."""
        n = self.settings.n_coordinates
        return sliding_window_view(
            np.resize(self._permutation(1), RING_SIZE + n - 1), n
        )

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one signature per set, given the concatenated shingle sets and their sizes."""
        positions = self.scatter[shingles % RING_SIZE]
        ranks = self.shifted_ranks
        offsets = lengths_to_offsets(sizes).tolist()
        signatures = np.full(
            (len(sizes), self.settings.n_coordinates), RING_SIZE, np.int32
        )
        for signature, start, end in zip(signatures, offsets, offsets[1:]):
            for block_start in range(start, end, BLOCK_SHINGLES):
                block = positions[block_start : min(block_start + BLOCK_SHINGLES, end)]
                np.minimum(signature, ranks[block].min(axis=0), out=signature)
        return signatures

    def __call__(self, texts: pa.Array) -> dict:
        """Return the ``SKETCH_SCHEMA`` columns: each set's size, 128-bit fingerprint and LSH buckets."""
        shingles, sizes = shingle_sets(texts, self.settings.shingle_words)
        signatures = self.signatures(shingles, sizes).astype(np.uint64)
        width = self.settings.band_width
        n_bands = self.settings.n_coordinates // width
        buckets = np.arange(n_bands, dtype=np.uint64) * GOLDEN_RATIO_64
        for offset in range(width):
            buckets = mix64(buckets + signatures[:, offset : n_bands * width : width])
        return {
            "n_shingles": sizes,
            "set_sum": np.diff(
                lengths_to_offsets(shingles.view(np.int64))[lengths_to_offsets(sizes)]
            ),
            "set_check": np.diff(
                lengths_to_offsets(mix64(shingles).view(np.int64))[
                    lengths_to_offsets(sizes)
                ]
            ),
            "buckets": list_column(
                buckets[sizes > 0].ravel().view(np.int64), n_bands * (sizes > 0)
            ),
        }


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles as one flat array, and the size of each set."""
    words = TokenizedTexts(texts, WHITESPACE_LOWER_TRANSLATION)
    hash_by_start = np.zeros(len(words), np.uint64)
    is_start = np.zeros(len(words), bool)
    for width, hashes in window_hashes(words.hashes(), shingle_words):
        starts = words.window_starts(width, shingle_words)
        hash_by_start[starts], is_start[starts] = hashes[starts], True
    shingles = mix64(hash_by_start[is_start])
    text_indices = words.text_of[is_start]
    for text_shingles in np.split(shingles, np.cumsum(words.per_text(is_start))):
        text_shingles.sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = (shingles[1:] != shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return shingles[is_first_occurrence], np.bincount(
        text_indices[is_first_occurrence], minlength=len(texts)
    )
