"""Tests for exact document statistics and for boosted trees trained with monotonic constraints."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotewatch.llm.boosting import BoostingParams, fit_trees
from quotewatch.llm.frames import labelled_sample
from quotewatch.llm.quality import (
    fit_quality_model,
    judge_quality,
    keep_good_documents,
    extract_text_features,
)
from quotewatch.llm.queries import read_table
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_ordered,
    generate_text,
    create_indexed_df,
)
from tests.support import get_physical_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "b\n", "\n", " ", "é#", "\r", "😀"])).map(
            "".join
        ),
        min_size=1,
    )
)
@settings(deadline=None, database=None, derandomize=True)
def test_counts_match_brute_force(texts):
    counts, features = extract_text_features(pa.array(texts))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS))) == [
        brute_force.quality_counts(text) for text in texts
    ]
    assert np.isfinite(features).all()


def test_falls_back_to_base_rules_without_labels(spark):
    repeated_phrase = "p q r s t p q r s t "
    texts = [
        *EDGE_CASE_TEXTS,
        VERY_LONG_TEXT,
        generate_text(9),
        generate_text(10),
        repeated_phrase + generate_text(40),
        repeated_phrase + generate_text(39),
    ]
    docs_df = create_indexed_df(spark, texts)
    model = fit_quality_model(
        docs_df,
        spark.createDataFrame([(0, None), (99, 0)], "doc_id bigint, quality int"),
    )
    rows = collect_ordered(
        judge_quality(docs_df, model), *COUNT_COLUMNS, "base_failed", "kept"
    )
    assert [row[:5] for row in rows] == [
        brute_force.quality_counts(text) for text in texts
    ]
    assert [row[6] for row in rows] == [False] * len(EDGE_CASE_TEXTS) + [
        True,
        False,
        True,
        True,
        False,
    ]
    assert all(row[5] != row[6] for row in rows)
    assert (
        get_physical_plan(keep_good_documents(docs_df, model)).count("ArrowEvalPython")
        == 1
    )


def test_predictions_match_held_out_labels(spark, corpus):
    docs_df, labels_df = (
        read_table(spark, corpus.folder, name) for name in ("documents", "labels")
    )
    scored_df = judge_quality(
        docs_df, fit_quality_model(docs_df, labels_df.filter("doc_id % 3 > 0"))
    )
    held_out_df = scored_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id").filter(
        "not base_failed"
    )
    keep_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.98 and keep_rate_by_label[0] <= 0.1


def test_training_sample_is_bounded_and_ignores_order_and_duplicates(spark):
    docs_df = create_indexed_df(spark, ["text"] * 50)
    labels_df = spark.range(500).selectExpr("id as doc_id", "1 as quality")
    first_sample, second_sample = (
        collect_ordered(labelled_sample(df, labels_df, 20, "doc_id", "text"), "id")
        for df in (docs_df, docs_df.union(docs_df))
    )
    assert first_sample == second_sample and len(set(first_sample)) == 20


def test_scores_respect_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.uniform(-3, 3, (3000, 3))
    signal = features[:, 0] - features[:, 1] + 2 * np.sin(4 * features).sum(axis=1)
    labels = (signal + rng.normal(size=3000) > 0).astype(float)

    def get_score_deltas(model, feature_index: int) -> np.ndarray:
        grid = np.repeat(features[:50, None], 100, axis=1)
        grid[:, :, feature_index] = np.linspace(-3, 3, 100)
        return np.diff(model.log_odds(grid.reshape(-1, 3)).reshape(50, 100))

    unconstrained = fit_trees(features, labels)
    constrained = fit_trees(features, labels, BoostingParams(), [1, -1, 0])
    assert (
        get_score_deltas(unconstrained, 0).min() < -0.1
        and get_score_deltas(constrained, 2).min() < -0.1
    )
    assert (
        get_score_deltas(constrained, 0).min() >= -1e-12
        and get_score_deltas(constrained, 1).max() <= 1e-12
    )
    assert ((unconstrained.log_odds(features) > 0) == labels).mean() > 0.9
    assert ((constrained.log_odds(features) > 0) == labels).mean() > 0.75
