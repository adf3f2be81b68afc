"""Tests that the suffix sort finds the same repeated spans as brute force, regardless of partitioning."""

import os
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotewatch.llm.repeats import SortLayout, find_repeats, loser_tree, remove_repeats
from quotewatch.llm.repeats.anchors import AnchorFinder
from quotewatch.llm.repeats.runs import TAG_DTYPE, Run
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_ordered,
    generate_text,
    create_indexed_df,
    with_conflicting_columns,
)

MULTI_LEVEL_LAYOUT = SortLayout(
    block_bytes=300, run_suffixes=150, fan_out=4, probe_spacing=5, most_common=100
)


def prefixes_of(texts: list[bytes]) -> list[int]:
    return [len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)]


def assert_repeats(spark, texts: list, min_bytes: int, layout: SortLayout) -> None:
    result_df = find_repeats(create_indexed_df(spark, texts), min_bytes, layout=layout)
    rows = collect_ordered(
        result_df, "repeated_spans", "kept_bytes", "n_bytes", "n_removed"
    )
    expected = brute_force.find_repeated_spans(texts, min_bytes)
    assert [
        ([tuple(span.values()) for span in spans], kept_bytes)
        for spans, kept_bytes, *_ in rows
    ] == expected
    assert all(
        n_bytes - n_removed == len(kept_bytes)
        for _, kept_bytes, n_bytes, n_removed in rows
    )


@pytest.mark.parametrize(
    "layout", [SortLayout(), MULTI_LEVEL_LAYOUT], ids=["one exchange", "many"]
)
def test_repeats_near_min_bytes_threshold(spark, layout):
    passages = [
        generate_text(200, n).encode("ascii", "replace").decode()[:n]
        for n in (399, 400, 401, 650)
    ]
    texts = [
        f"{generate_text(n * 9, p)}{n}{text}{n}{generate_text(30, (n, p))}"
        for p, text in enumerate(passages)
        for n in (0, 1)
    ]
    full_text = generate_text(150, "halves")
    texts += [
        full_text[:300],
        full_text[300:600],
        full_text,
        "b" * 400,
        "c" * 401,
        "abc" * 140,
        generate_text(90, "own") * 2,
    ]
    texts += [
        f"{generate_text(n % 40, n)} {passages[3][n % 7 : 380 + n]} {generate_text(20, -n)}"
        for n in range(150)
    ]
    assert_repeats(spark, [*EDGE_CASE_TEXTS, *texts], 400, layout)


@pytest.mark.parametrize("min_bytes", [1, 2, 13, 18])
def test_repeats_with_two_letter_alphabet(spark, min_bytes):
    rng = Random(min_bytes)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(60)]
    assert_repeats(spark, [*texts, "z", "aézb"], min_bytes, MULTI_LEVEL_LAYOUT)


def test_removes_only_repeated_span_from_very_long_text(spark):
    passage = generate_text(100, "passage")
    docs_df = create_indexed_df(
        spark,
        [
            f"{VERY_LONG_TEXT}<{passage}>",
            f"[{passage}]",
            None,
            f"é{'q' * 401}",
            f"ǩ{'q' * 401}",
        ],
    )
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert collect_ordered(remove_repeats(docs_df), "text") == [
        f"{VERY_LONG_TEXT}<>",
        "[]",
        None,
        replacement_char,
        replacement_char,
    ]


def test_treats_each_row_as_a_document_despite_duplicate_or_null_ids(spark):
    rows = [
        (1, generate_text(99, 1)),
        (1, generate_text(99, 1)),
        (1, generate_text(99, 2)),
        (None, generate_text(99, 3)),
    ]
    actual = find_repeats(
        spark.createDataFrame(rows, "doc_id int, text string")
    ).collect()
    assert sorted(row.kept_bytes.decode() for row in actual) == sorted(
        ["", "", generate_text(99, 2), generate_text(99, 3)]
    )


def assert_shared_passages(spark, texts: list, min_words: int) -> None:
    rows = collect_ordered(
        find_repeats(create_indexed_df(spark, texts), shared_words=min_words),
        "shared_spans",
        "n_shared_bytes",
    )
    expected = brute_force.find_shared_spans(texts, min_words)
    assert [[tuple(span.values()) for span in spans] for spans, _ in rows] == expected
    assert [n_bytes for _, n_bytes in rows] == [
        sum(end - start for start, end in spans) for spans in expected
    ]


def test_shared_passages_near_min_words_threshold(spark):
    texts = [
        f"{generate_text(n * 9, p)} <{n} {generate_text(p, -p)} {n}> {generate_text(30, (n, p))}"
        for p in (50, 51, 52)
        for n in (0, 1)
    ]
    words = generate_text(140, "common").split()
    texts += [
        f"{generate_text(n % 40, n)} {' '.join(words[n % 7 : 50 + n])} {generate_text(20, (n, n))}"
        for n in range(90)
    ]
    texts += [
        generate_text(60, "spaced"),
        generate_text(60, "spaced").replace(" ", "\r\n"),
        f"{generate_text(70, 'own')} " * 2,
    ]
    texts += [
        " ".join(words[:30]),
        " ".join(words[30:60]),
        "b " * 51,
        "b " * 300,
        *[generate_text(80, "copied")] * 3,
    ]
    assert_shared_passages(spark, [*EDGE_CASE_TEXTS, *texts], 51)


@pytest.mark.parametrize("width", [1, 12])
def test_shared_passages_with_two_word_vocabulary(spark, width):
    rng = Random(width)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(60)]
    assert_shared_passages(spark, [*texts, "z z", "a é b"], width)


def test_detects_shared_passages_in_duplicate_rows(spark):
    rows = [
        (1, generate_text(9, 1)),
        (1, generate_text(9, 1)),
        (1, generate_text(9, 2)),
        (None, generate_text(9, 3)),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id int, text string"), "shared_spans"
    )
    actual = find_repeats(docs_df, shared_words=5).collect()
    assert (
        len(actual) == len(rows)
        and [row.text for row in actual if row.shared_spans]
        == [generate_text(9, 1)] * 2
    )
    assert find_repeats(create_indexed_df(spark, []), shared_words=5).collect() == []


@given(
    st.lists(
        st.lists(st.text("ab", max_size=40).map(str.encode)).map(sorted), max_size=9
    )
)
@settings(deadline=None, database=None, derandomize=True)
def test_loser_tree_sorts_without_rescanning_common_prefixes(runs):
    match_lengths = []
    common_prefix = loser_tree.common_prefix

    def common_prefix_spy(left: bytes, right: bytes, known_length: int) -> int:
        match_lengths.append(common_prefix(left, right, known_length) - known_length)
        return known_length + match_lengths[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(loser_tree, "common_prefix", common_prefix_spy)
        steps = list(loser_tree.merge(runs, list(map(prefixes_of, runs))))
    merged = [runs[run_index][position] for run_index, position, _ in steps]
    assert merged == sorted(sum(runs, [])) and [
        prefix_length for *_, prefix_length in steps
    ] == prefixes_of(merged)
    assert sum(match_lengths) == sum(prefixes_of(merged)) - sum(
        sum(prefixes_of(run)) for run in runs
    )


def test_front_coding_round_trip():
    suffixes = [b"banana"[start:] for start in range(6)] * 2
    run = Run(suffixes, [bytes(n) for n in range(12)], np.zeros(12, TAG_DTYPE)).sorted()
    decoded = Run.decode(run.encode())
    assert (decoded.suffixes, decoded.contexts) == (sorted(suffixes), run.contexts)
    assert list(decoded.tags["prefix"]) == prefixes_of(sorted(suffixes))


def test_line_shared_by_all_documents_causes_no_bucket_skew():
    shared_line = generate_text(60, "line").encode()[:380]
    texts = [
        generate_text(80, n).encode() + shared_line + generate_text(80, -n).encode()
        for n in range(1, 301)
    ]

    def get_max_bucket_size(frequent_ngrams: bytes) -> int:
        data = b"".join(texts)
        anchors = AnchorFinder(400, frequent_ngrams).stretches(
            data, np.array(list(map(len, texts)))
        )[2]
        return max(Counter(data[anchor : anchor + 32] for anchor in anchors).values())

    ngram_counts = Counter(
        text[start : start + 32] for text in texts for start in range(len(text) - 31)
    )
    assert get_max_bucket_size(b"") > 250
    assert (
        get_max_bucket_size(
            b"".join(ngram for ngram, count in ngram_counts.items() if count > 10)
        )
        <= 10
    )
