"""Tests that encoding and decoding match the sentencepiece library."""

import os
from pathlib import Path
from random import Random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from quotewatch.llm.arrays import lengths_to_offsets
from quotewatch.llm.pieces import PieceModel, decode_pieces, encode_pieces
from quotewatch.llm.pieces.backtracking import FEW_WORDS, NO_SYMBOL, Splitter
from quotewatch.llm.queries import PIECE_MODEL_FILE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_ordered,
    create_indexed_df,
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE))
    )


def test_encode_and_decode_match_sentencepiece(spark, piece_model, library):
    rng = Random(0)
    fragments = [
        *piece_model.pieces[259::9],
        *[" ", " " * 7, " " * 33, "\n", "▁", "😀", "\U0010ffff", "aaaaa", "<s>"] * 50,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        VERY_LONG_TEXT,
        "a" * 100_000,
        *(" " * n for n in range(1, 70)),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(2000)
    ]
    decoded_df = decode_pieces(
        encode_pieces(create_indexed_df(spark, texts), piece_model), piece_model
    )
    expected = library.encode([text or "" for text in texts])
    assert collect_ordered(decoded_df, "ids", "decoded") == [
        (ids, library.decode(ids) or "") for ids in expected
    ]


def test_decodes_arbitrary_token_ids(spark, piece_model, library):
    rng = Random(0)
    id_sequences = [
        rng.choices([0, 1, 2, 35, 200, 230, 133, 140, 28705, 259, 272], k=n % 7)
        for n in range(1000)
    ]
    ids_df = spark.createDataFrame(
        list(enumerate([*id_sequences, None, [None, -1, 32000]])),
        "n int, ids array<int>",
    )
    expected = [library.decode(ids) or "" for ids in [*id_sequences, [], [0, 0, 0]]]
    assert collect_ordered(decode_pieces(ids_df, piece_model), "decoded") == expected


@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=4),
        st.integers(0, 4),
        min_size=8,
        max_size=60,
    ),
    st.lists(st.text("abc", min_size=1, max_size=25), min_size=1, max_size=4),
    st.sampled_from([1, FEW_WORDS + 1]),
)
@settings(deadline=None, database=None, derandomize=True)
def test_backtracking_matches_bpe_merges_with_tied_scores(scores, words, n_copies):
    splitter, words = Splitter(dict.fromkeys("abc", 0) | scores), words * n_copies
    offsets = lengths_to_offsets(np.array([len(word) + 1 for word in words]))
    symbol_ids = splitter.split(
        "".join(f"{word}|" for word in words), offsets[:-1], offsets[1:] - 1
    )
    actual = [
        splitter.symbols[symbol_id]
        for symbol_id in symbol_ids
        if symbol_id != NO_SYMBOL
    ]
    assert actual == [piece for word in words for piece in splitter.merge(word)]


def test_rejects_non_bpe_models(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel.load(tmp_path / "empty.model")
