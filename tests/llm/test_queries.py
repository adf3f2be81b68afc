"""End-to-end tests of the built-in queries and corpus pipeline against SQL and brute-force references."""

import hashlib
import html
import os
import re
from pathlib import Path

import pytest
import sentencepiece

import corpus_pipeline
from quotewatch.llm import queries, queries_sql
from quotewatch.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_ordered,
    create_indexed_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}
PII_PATTERN = re.compile(
    r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\d{16}|[0-9a-fA-F]{40}"
)


@pytest.fixture(scope="module")
def small(datasets):
    return datasets("sf0.001")


@pytest.fixture(scope="module")
def texts(small):
    return list(small.frame("FROM documents", "doc_id").text)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def encode_texts(texts: list[str]) -> list[list[int]]:
    model_file = str(Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE))
    return sentencepiece.SentencePieceProcessor(model_file=model_file).encode(texts)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, corpus, query):
    result = query(spark, corpus.folder).toArrow()
    expected = corpus.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert [(field.name, field.type) for field in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_rows(result), collect_rows(expected))


def test_cli_writes_query_result(spark, small, texts, tmp_path):
    main(
        [
            "toxicity_scores",
            "--data",
            small.folder,
            "--output",
            str(tmp_path / "scores"),
        ],
        spark,
    )
    assert collect_ordered(
        spark.read.parquet(str(tmp_path / "scores")), "doc_id"
    ) == list(range(len(texts)))


def test_quality_counts_match_brute_force(spark, small, texts):
    scored_df = queries.quality_verdicts(spark, small.folder)
    assert collect_ordered(scored_df, *scored_df.columns[1:6]) == list(
        map(brute_force.quality_counts, texts)
    )


def test_token_digests_match_sentencepiece(spark, small, texts):
    assert collect_ordered(
        queries.piece_round_trip(spark, small.folder),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == [
        (len(ids), sha256(",".join(map(str, ids)).encode()), sha256(text.encode()))
        for text, ids in zip(texts, encode_texts(texts))
    ]


def test_repeat_digests_match_brute_force(spark, small, texts):
    actual = collect_ordered(
        queries.repeated_passages(spark, small.folder), "n_spans", "kept_sha256"
    )
    assert actual == [
        (len(spans), sha256(kept_bytes))
        for spans, kept_bytes in brute_force.find_repeated_spans(texts, 400)
    ]


def test_repeated_passages_flags_documents_and_returns_remaining_text(spark, tmp_path):
    passage = " ".join(f"word{n:03d}" for n in range(60))
    short_passage = " ".join(f"w{n}" for n in range(60))
    input_texts = [f"A{passage}B", f"C{passage}D", short_passage, short_passage, None]
    spark.createDataFrame(
        list(enumerate(input_texts)), ["doc_id", "text"]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_ordered(
        queries.repeated_passages(spark, str(tmp_path)), "has_repeats", "text"
    )
    assert actual == [
        (True, "AB"),
        (True, "CD"),
        (False, short_passage),
        (False, short_passage),
        (False, None),
    ]


def test_reports_shared_passages_over_fifty_words_even_below_removal_threshold(
    spark, tmp_path
):
    over_limit = " ".join(f"w{n}" for n in range(51))
    at_limit = " ".join(f"v{n}" for n in range(50))
    input_texts = [
        f"A {over_limit} B",
        f"C {over_limit} D",
        f"E {at_limit} F",
        f"G {at_limit} H",
        None,
    ]
    spark.createDataFrame(
        list(enumerate(input_texts)), ["doc_id", "text"]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_ordered(
        queries.repeated_passages(spark, str(tmp_path)),
        "shares_passage",
        "n_shared_bytes",
        "n_removed",
    )
    assert actual == [(True, len(over_limit), 0)] * 2 + [(False, 0, 0)] * 3


def test_replaces_all_pii_and_leaves_other_texts_unchanged(spark, small, texts):
    for before, after in zip(
        texts,
        collect_ordered(queries.surrogate_texts(spark, small.folder), "text"),
        strict=True,
    ):
        pii_values = PII_PATTERN.findall(before)
        assert (before != after) == bool(pii_values) and not any(
            value in after for value in pii_values
        )


def test_every_article_is_extracted(spark, corpus):
    pages = corpus.frame("FROM pages", "page_id").html
    articles = [re.search("<article>(.*)</article>", page, re.S)[1] for page in pages]
    expected = [
        " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for article in articles
    ]
    assert (
        collect_ordered(queries.page_main_texts(spark, corpus.folder), "text")
        == expected
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, small, texts):
    quality_ids = collect_ordered(
        queries.quality_verdicts(spark, small.folder).filter("kept"), "doc_id"
    )
    groups = brute_force.near_duplicates(
        [texts[doc_id] for doc_id in quality_ids], 5, 80
    )
    deduplicated_ids = [
        doc_id for i, doc_id in enumerate(quality_ids) if groups[i][1] == i
    ]
    hits = brute_force.contamination(
        [texts[doc_id] for doc_id in deduplicated_ids],
        small.sql("FROM benchmark").fetchall(),
    )
    clean_ids = [
        doc_id
        for doc_id, (n_words, n_hit, _) in zip(deduplicated_ids, hits)
        if 20 * n_hit < n_words
    ]
    assert len(texts) > len(quality_ids) > len(deduplicated_ids) > len(clean_ids)

    rows = collect_ordered(
        corpus_pipeline.run(spark, small.folder), "doc_id", "ids", "round_trip"
    )
    assert [doc_id for doc_id, _, _ in rows] == clean_ids
    for (doc_id, token_ids, round_trip), unmasked_token_ids in zip(
        rows, encode_texts([texts[doc_id] for doc_id in clean_ids])
    ):
        assert round_trip and (token_ids != unmasked_token_ids) == bool(
            PII_PATTERN.search(texts[doc_id])
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, small, name, stage):
    base_df = create_indexed_df(spark, [*EDGE_CASE_TEXTS, VERY_LONG_TEXT]).selectExpr(
        "*", "bigint(null) as n_chars"
    )
    docs_df = with_conflicting_columns(
        base_df.union(base_df), "kept", "n_words", "n_replaced", "ids"
    )
    result_df = stage(spark, docs_df, small.folder)
    representative_ids = sorted(
        {root for _, root in brute_force.near_duplicates(EDGE_CASE_TEXTS, 5, 80)}
    )
    expected = {"quality_rules": [], "near_dedup": representative_ids}.get(
        name, sorted([*range(len(EDGE_CASE_TEXTS))] * 2)
    )
    assert (
        sorted(
            row.doc_id
            for row in result_df.collect()
            if row.doc_id < len(EDGE_CASE_TEXTS)
        )
        == expected
    )
    assert name == "sentencepiece" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, docs_df.limit(0), small.folder).collect() == []


def test_warns_only_for_default_surrogate_key(spark, caplog):
    session = spark.newSession()
    session.conf.set(queries.SURROGATE_KEY_CONF, "made up")
    assert (
        queries.get_surrogate_key(session) == "made up"
        and "trial key" not in caplog.text
    )
    assert (
        queries.get_surrogate_key(spark) == queries.DEFAULT_SURROGATE_KEY
        and "trial key" in caplog.text
    )
