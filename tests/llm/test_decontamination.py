"""Tests that contamination detection is exact regardless of benchmark sharding or hash collisions."""

import numpy as np
import pyarrow as pa
import pytest

from quotewatch.llm.decontamination import (
    BenchmarkIndex,
    decontaminate,
    find_contamination,
)
from quotewatch.llm.words import ALPHANUMERIC_LOWER_TRANSLATION, TokenizedTexts
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_ordered,
    generate_text,
    create_indexed_df,
)
from tests.support import get_physical_plan

PASSAGE = generate_text(20, "passage")
OTHER = generate_text(13, "other")
BENCHMARK_ITEMS = [
    (10, PASSAGE),
    (9, PASSAGE),
    (9, PASSAGE),
    (2, OTHER),
    (3, "Two Words"),
    (4, None),
    (5, "?!"),
    (None, "a a a"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{VERY_LONG_TEXT} {PASSAGE}",
    PASSAGE.replace(" ", "_,\n").replace("k", "K"),
    " ".join(PASSAGE.split()[:12]),
    " ".join(PASSAGE.split()[12:]),
    f"{generate_text(247)} {OTHER}",
    f"{generate_text(248)} {OTHER}",
    "ends with two",
    "words: TWO-words two words and two wordsmiths",
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("shard_bytes", [1 << 20, 150])
def test_contamination_matches_brute_force(spark, benchmark, shard_bytes):
    result_df = find_contamination(
        create_indexed_df(spark, TEXTS), benchmark, shard_bytes=shard_bytes
    )
    expected = [
        (*row, row[1] > 0 and 20 * row[1] >= row[0])
        for row in brute_force.contamination(TEXTS, BENCHMARK_ITEMS)
    ]
    assert (
        collect_ordered(result_df, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )
    assert [row[3] for row in expected[-4:-2]] == [True, False] and expected[-7][2] == [
        "10",
        "9",
    ]


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    index = BenchmarkIndex(
        pa.table({"item_id": ["1"], "text": ["b c d e"]}), window_words=3
    )
    [(_, starts, _)] = index.occurrences(
        TokenizedTexts(pa.array(["a b c d f e"]), ALPHANUMERIC_LOWER_TRANSLATION)
    )
    assert list(starts) == [1]


def test_decontaminate_removes_spans_or_documents(spark, benchmark):
    texts = [None, "clean", f"Ü: {OTHER}!", f"{generate_text(300)} (two words) é"]
    docs_df = create_indexed_df(spark, texts)
    assert collect_ordered(decontaminate(docs_df, benchmark), "text") == [
        *texts[:2],
        texts[3],
    ]
    assert collect_ordered(decontaminate(docs_df, benchmark, "spans"), "text") == [
        *texts[:2],
        "Ü: !",
        f"{generate_text(300)} () é",
    ]
    assert collect_ordered(decontaminate(docs_df, benchmark, "both"), "text") == [
        *texts[:2],
        f"{generate_text(300)} () é",
    ]
    with pytest.raises(ValueError, match="Cannot remove"):
        decontaminate(docs_df, benchmark, "lines")


def test_empty_benchmark_produces_no_matches_and_no_shuffle(spark, benchmark):
    result_df = find_contamination(
        spark.range(2).selectExpr("id", "'two words' as text"), benchmark.limit(0)
    )
    assert collect_ordered(result_df, "n_words", "n_hit") == [(2, 0)] * 2
    assert "Exchange" not in get_physical_plan(result_df)
