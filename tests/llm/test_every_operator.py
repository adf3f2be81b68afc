"""Contract tests for all operators: empty input, duplicate rows and pass-through columns."""

import numpy as np
import pytest

from quotewatch.llm.boosting import fit_trees
from quotewatch.llm.decontamination import decontaminate, find_contamination
from quotewatch.llm.main_text import extract_main_text, stock_extractor
from quotewatch.llm.near_duplicates import drop_near_duplicates
from quotewatch.llm.pieces import decode_pieces, encode_pieces
from quotewatch.llm.pii import replace_personal_data
from quotewatch.llm.quality import (
    MONOTONIC_CONSTRAINTS,
    judge_quality,
    keep_good_documents,
)
from quotewatch.llm.queries import load_piece_model
from quotewatch.llm.repeats import find_repeats
from quotewatch.llm.toxicity import fit_toxicity_model, score_toxicity
from quotewatch.llm.urls import judge_urls, keep_allowed_urls
from quotewatch.llm.warc import build_derivatives
from tests.llm.support import generate_text, create_indexed_df, with_conflicting_columns

NEUTRAL_QUALITY_MODEL = fit_trees(
    np.zeros((0, len(MONOTONIC_CONSTRAINTS))), np.zeros(0)
)


def create_lookup_df(df):
    """Create a single-row DataFrame usable as a benchmark, URL rule or label table."""
    columns = "1 item_id, 'b c' text, 'block' verdict, 'net' host, '/' path, 0L doc_id, 1 toxic"
    return df.sparkSession.sql(f"SELECT {columns}")


# Maps each name to (operator, one of its output columns or None if it adds no columns).
OPERATORS = {
    "find_contamination": (
        lambda df: find_contamination(df, create_lookup_df(df)),
        "item_ids",
    ),
    "decontaminate": (lambda df: decontaminate(df, create_lookup_df(df), "both"), None),
    "judge_quality": (lambda df: judge_quality(df, NEUTRAL_QUALITY_MODEL), "kept"),
    "keep_good_documents": (
        lambda df: keep_good_documents(df, NEUTRAL_QUALITY_MODEL),
        None,
    ),
    "pieces": (
        lambda df: decode_pieces(encode_pieces(df, model := load_piece_model()), model),
        "ids",
    ),
    "build_derivatives": (lambda df: build_derivatives(df, "text"), "problem"),
    "judge_urls": (
        lambda df: judge_urls(df, create_lookup_df(df), url_column="text"),
        "host",
    ),
    "keep_allowed_urls": (
        lambda df: keep_allowed_urls(df, create_lookup_df(df), url_column="text"),
        None,
    ),
    "find_repeats": (find_repeats, "n_bytes"),
    "replace_personal_data": (
        lambda df: replace_personal_data(df, "key"),
        "n_replaced",
    ),
    "drop_near_duplicates": (drop_near_duplicates, None),
    "extract_main_text": (
        lambda df: extract_main_text(df, stock_extractor(), "text"),
        "n_chars",
    ),
    "score_toxicity": (
        lambda df: score_toxicity(df, fit_toxicity_model(df, create_lookup_df(df))),
        "is_toxic",
    ),
}
RESULTS = [output_column for _, output_column in OPERATORS.values() if output_column]


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_duplicate_rows_and_preserves_other_columns(spark, name):
    operator, output_column = OPERATORS[name]
    docs_df = with_conflicting_columns(
        create_indexed_df(spark, [generate_text(30)]), *RESULTS
    )
    rows = [row.asDict() for row in operator(docs_df.union(docs_df)).collect()]
    assert rows == rows[:1] * (1 if name == "drop_near_duplicates" else 2)
    assert [
        column for column in docs_df.columns[2:] if rows[0][column] != {1: column}
    ] == ([output_column] if output_column else [])
    assert output_column or list(rows[0]) == docs_df.columns


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name][0](create_indexed_df(spark, [])).collect() == []
