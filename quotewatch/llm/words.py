"""Tokenizes a batch of texts without allocating a Python object per token.

All separators are ASCII, so splitting on UTF-8 bytes is equivalent to splitting on characters.
"""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    lengths_to_offsets,
    dense_ids,
    flat_bytes,
    mix64,
    concat_ranges,
)

SEPARATOR = b"\n"
BLOCK_BYTES = 8
BLOCK_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(BLOCK_BYTES + 1)], np.uint64
)


def make_translation_table(separators: str, fold_case: bool = False) -> bytes:
    """Return a byte translation table that maps ``separators`` to ``SEPARATOR`` and optionally lowercases A-Z."""
    table = bytes(
        SEPARATOR[0] if chr(byte) in separators else byte for byte in range(256)
    )
    return table.lower() if fold_case else table


LINES_TRANSLATION = make_translation_table("\n")
WHITESPACE_TRANSLATION = make_translation_table(string.whitespace)
WHITESPACE_LOWER_TRANSLATION = make_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC_LOWER_TRANSLATION = make_translation_table(
    "".join(chr(byte) for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


class TokenizedTexts:
    """The tokens of a batch of texts, in order. Null texts have no tokens.

    Attributes:
        data: The concatenated texts after byte translation, each followed by ``SEPARATOR``.
        text_starts: The start offset of each text in ``data``.
        starts, ends, lengths: The byte offsets and length of each token in ``data``.
        bounds: The token index boundaries of each text.
        counts: The number of tokens in each text.
    """

    def __init__(self, texts: pa.Array, table: bytes):
        data, text_offsets = flat_bytes(
            pc.binary_join_element_wise(
                texts.cast(pa.binary()).fill_null(b""), b"", SEPARATOR
            )
        )
        self.data = data.tobytes().translate(table)
        self.text_starts = text_offsets[:-1]
        token_boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self.data, np.uint8) != SEPARATOR[0], prepend=False)
        )
        self.starts = token_boundaries[0::2].copy()
        self.ends = token_boundaries[1::2].copy()
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of tokens from each token to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def values(self) -> pa.Array:
        """The tokens as an Arrow binary array."""
        return binary_array(
            self.data.translate(None, SEPARATOR), lengths_to_offsets(self.lengths)
        )

    @cached_property
    def ids(self) -> np.ndarray:
        """A dense ID for each token. Tokens share an ID if and only if they are equal."""
        return dense_ids(self.values)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its first ``max_bytes``. Hashes are stable across tasks."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        blocks = np.ndarray(
            len(self.data), "<u8", self.data + bytes(BLOCK_BYTES), strides=(1,)
        )

        def hash_blocks(starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            block = blocks[starts] & BLOCK_MASKS[np.minimum(bytes_left, BLOCK_BYTES)]
            return mix64(block + bytes_left.astype(np.uint64) * GOLDEN_RATIO_64)

        hashes = hash_blocks(self.starts, lengths)
        long_tokens = np.flatnonzero(lengths > BLOCK_BYTES)
        n_tail_blocks = (lengths[long_tokens] - 1) // BLOCK_BYTES
        token_indices = np.repeat(long_tokens, n_tail_blocks)
        offsets = BLOCK_BYTES * concat_ranges(
            np.ones_like(n_tail_blocks), n_tail_blocks
        )
        tail_hashes = hash_blocks(
            self.starts[token_indices] + offsets, lengths[token_indices] - offsets
        )
        hashes[long_tokens] = mix64(
            hashes[long_tokens]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1])
        )
        return hashes

    def window_starts(self, width: int, full_width: int) -> np.ndarray:
        """Return the start index of each ``width``-token window. A text shorter than ``full_width`` is one window."""
        if width < full_width:
            return self.bounds[:-1][self.counts == width]
        return np.flatnonzero(self.remaining >= width)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])
