"""Scores document quality using two fixed rules and gradient-boosted trees over text statistics.

Scoring is a single pass with no shuffle: each task extracts features for a batch and evaluates all trees at once.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.arrays import flatten_list_column, list_column
from quotewatch.functions.names import column
from quotewatch.llm.arrays import (
    range_coverage_mask,
    flat_bytes,
    pair_ids,
    duplicate_mask,
    window_ids,
)
from quotewatch.llm.boosting import BoostedTrees, BoostingParams, fit_trees, sigmoid
from quotewatch.llm.frames import labelled_sample, text_or_empty, with_arrow_columns
from quotewatch.llm.words import (
    LINES_TRANSLATION,
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW_WORDS = 5

# The model is fitted on at most this many labelled documents.
MAX_TRAINING_ROWS = 20_000

# Byte classes to count. A multi-byte UTF-8 character is one leading byte followed by continuation bytes.
BYTE_CLASSES = {
    "symbol": b"#*$%&|<>",
    "upper": string.ascii_uppercase.encode(),
    "lower": string.ascii_lowercase.encode(),
    "digit": string.digits.encode(),
    "exclamation": b"!?",
    "stop": b".,;:",
    "leading": bytes(range(0xC0, 0x100)),
    "continuing": bytes(range(0x80, 0xC0)),
}
CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(BYTE_CLASSES.values())
            if byte in members
        ),
        len(BYTE_CLASSES),
    )
    for byte in range(256)
)

# The model's features and their monotonic constraints: 1 is increasing, -1 is decreasing, 0 is unconstrained.
MONOTONIC_CONSTRAINTS = {
    "n_words": 1,
    "mean_word_length": 0,
    "words_per_line": 0,
    "short_word_share": 0,
    "distinct_word_share": 0,
    "top_word_share": -1,
    "repeat_word_share": -1,
    "dup_line_share": -1,
    "symbols_per_word": -1,
    "exclamations_per_word": -1,
    "stops_per_word": 0,
    "letter_share": 1,
    "upper_share": -1,
    "digit_share": -1,
}

COUNTS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    boosting_params: BoostingParams = BoostingParams(
        depth=3, min_leaf_weight=0.25, min_gain=2.0
    ),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> BoostedTrees:
    """Fit boosted trees with ``MONOTONIC_CONSTRAINTS`` on at most ``max_rows`` labelled documents.

    A label is 1 for a good document and 0 for a bad one. Null labels, missing documents and documents that fail
    the fixed rules are ignored. If no training rows remain, the model scores every document 0.5 and rejects none.
    """
    binary_labels = labels.select(
        column(id_column), (column(label_column).cast("double") > 0).alias("good")
    ).dropna()

    def extract_batch_features(texts: pa.Array) -> dict:
        counts, matrix = extract_text_features(texts)
        return {
            "features": list_column(matrix.ravel(), np.full(*matrix.shape)),
            "failed": _fails_rules(counts),
        }

    sample = labelled_sample(docs, binary_labels, max_rows, id_column, text_column)
    with_features = with_arrow_columns(
        sample,
        extract_batch_features,
        "features array<double>, failed boolean",
        F.col("text"),
    )
    training_rows = (
        with_features.filter("not failed")
        .select("id", "features", "good")
        .toArrow()
        .sort_by("id")
    )
    matrix = flatten_list_column(training_rows, "features").reshape(
        -1, len(MONOTONIC_CONSTRAINTS)
    )
    return fit_trees(
        matrix,
        training_rows["good"].to_numpy().astype(float),
        boosting_params,
        list(MONOTONIC_CONSTRAINTS.values()),
    )


def judge_quality(
    docs: DataFrame,
    model: BoostedTrees,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add text statistics and a quality score. Words are split on ASCII whitespace; a null text has no words.

    Returns:
        ``docs`` with ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
        lines that duplicate an earlier line), ``n_repeat_words`` (words in five-word windows that occur
        more than once), ``base_failed`` (fewer than 10 words, or more than 20% of them repeated), the model's
        ``quality_score`` and ``kept`` (passes the fixed rules and scores at least ``min_score``).
    """

    def score_batch(texts: pa.Array) -> dict:
        counts, features = extract_text_features(texts)
        failed = _fails_rules(counts)
        score = sigmoid(model.log_odds(features))
        return counts | {
            "base_failed": failed,
            "quality_score": score,
            "kept": ~failed & (score >= min_score),
        }

    schema = f"{COUNTS_SCHEMA}, base_failed boolean, kept boolean, quality_score double"
    return with_arrow_columns(docs, score_batch, schema, text_or_empty(text_column))


def keep_good_documents(
    docs: DataFrame,
    model: BoostedTrees,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` that ``judge_quality`` marks as ``kept``, with only the input columns."""
    packed = docs.select(F.struct("*").alias("row"), column(text_column).alias("text"))
    return judge_quality(packed, model, min_score).filter("kept").select("row.*")


def extract_text_features(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return exact per-text counts and a feature matrix with columns in ``MONOTONIC_CONSTRAINTS`` order."""
    words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
    byte_counts = _count_byte_classes(texts)
    n_lines, n_dup_lines = _count_lines(TokenizedTexts(texts, LINES_TRANSLATION), words)
    word_ids = pair_ids(words.text_of, words.ids)
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, words.text_of, np.bincount(word_ids)[word_ids])
    counts = {
        "n_words": words.counts,
        "word_chars": words.per_text(words.lengths) - byte_counts["continuing"],
        "n_symbols": byte_counts["symbol"],
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeat_words(words, word_ids),
    }
    per_word, per_char, per_line = (
        1 / np.maximum(n, 1) for n in (words.counts, counts["word_chars"], n_lines)
    )
    features = {
        "n_words": words.counts,
        "mean_word_length": counts["word_chars"] * per_word,
        "words_per_line": words.counts * per_line,
        "short_word_share": words.per_text(words.lengths <= 3) * per_word,
        "distinct_word_share": words.per_text(~duplicate_mask(word_ids)) * per_word,
        "top_word_share": top_word_count * per_word,
        "repeat_word_share": counts["n_repeat_words"] * per_word,
        "dup_line_share": n_dup_lines * per_line,
        "symbols_per_word": byte_counts["symbol"] * per_word,
        "exclamations_per_word": byte_counts["exclamation"] * per_word,
        "stops_per_word": byte_counts["stop"] * per_word,
        "letter_share": (
            byte_counts["upper"] + byte_counts["lower"] + byte_counts["leading"]
        )
        * per_char,
        "upper_share": byte_counts["upper"] * per_char,
        "digit_share": byte_counts["digit"] * per_char,
    }
    return counts, np.column_stack([features[name] for name in MONOTONIC_CONSTRAINTS])


def _fails_rules(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _count_byte_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flat_bytes(texts)
    n_classes = len(BYTE_CLASSES) + 1
    bin_ids = np.repeat(n_classes * np.arange(len(texts)), np.diff(offsets))
    bin_ids += np.frombuffer(data.tobytes().translate(CLASS_OF_BYTE), np.uint8)
    return dict(
        zip(
            BYTE_CLASSES,
            np.bincount(bin_ids, minlength=n_classes * len(texts))
            .reshape(-1, n_classes)
            .T,
        )
    )


def _count_lines(
    lines: TokenizedTexts, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text counts of non-blank lines and of those that duplicate an earlier line."""
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    return lines.per_text(has_word), lines.per_text(
        has_word & duplicate_mask(pair_ids(lines.text_of, lines.ids))
    )


def _count_repeat_words(words: TokenizedTexts, word_ids: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text. ``word_ids`` must not be shared across texts."""
    starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW_WORDS)
    ngram_ids = window_ids(word_ids, REPEAT_WINDOW_WORDS)[starts]
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return words.per_text(
        range_coverage_mask(
            len(words), repeat_starts, repeat_starts + REPEAT_WINDOW_WORDS
        )
    )
