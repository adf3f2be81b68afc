"""Extracts term features for the classifier chain: lowercased words and their prefix stems."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotewatch.detectors.arrays import list_column
from quotewatch.llm.arrays import GOLDEN_RATIO_64, HashIndex, dense_ids, duplicate_mask
from quotewatch.llm.toxicity.chain import TermMatrix
from quotewatch.llm.words import ALPHANUMERIC_LOWER_TRANSLATION, TokenizedTexts

# Byte lengths of the word prefixes used as stems, so that inflected forms can share a weight.
STEM_BYTES = (4, 5, 6, 7, 8)

# Term counts are length-normalized for texts with more words than this.
SHORT_TEXT_WORDS = 200


class Terms:
    """The hash and source text index of every term in a batch of texts, in word order."""

    def __init__(self, texts: pa.Array):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        words = TokenizedTexts(normalized, ALPHANUMERIC_LOWER_TRANSLATION)
        is_term = words.lengths[:, None] > np.array([0, *STEM_BYTES])
        self.hashes = np.column_stack(
            [words.hashes(max_bytes) for max_bytes in (None, *STEM_BYTES)]
        )[is_term]
        self.text_of = np.repeat(words.text_of, is_term.sum(axis=1))
        self.n_words = words.counts

    def distinct(self) -> pa.Array:
        """Return a list of distinct term hashes for each text."""
        is_first = ~duplicate_mask(
            dense_ids(self.hashes + self.text_of.astype(np.uint64) * GOLDEN_RATIO_64)
        )
        counts = np.bincount(self.text_of[is_first], minlength=len(self.n_words))
        return list_column(self.hashes[is_first].view(np.int64), counts)

    def matrix(self, vocabulary: HashIndex) -> TermMatrix:
        """Return log-scaled, length-normalized counts of vocabulary terms; one occurrence in a short text is 1."""
        matched, terms = vocabulary.find(self.hashes)
        cell_keys, counts = np.unique(
            terms << 32 | self.text_of[matched], return_counts=True
        )
        terms, rows = np.divmod(cell_keys, 1 << 32)
        length_norm = np.sqrt(np.maximum(self.n_words / SHORT_TEXT_WORDS, 1))
        return TermMatrix(
            rows,
            terms,
            np.log2(1 + counts / length_norm[rows]),
            len(self.n_words),
            len(vocabulary.hashes),
        )
