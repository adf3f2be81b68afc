"""Tests that the classifier chain detects toxicity in unseen documents. The abusive texts are synthetic test data."""

import numpy as np
from pyspark.sql import functions as F

from quotewatch.llm.arrays import HashIndex
from quotewatch.llm.queries import read_table
from quotewatch.llm.toxicity import ClassifierChain, fit_toxicity_model, score_toxicity
from quotewatch.llm.toxicity.chain import TermMatrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    collect_ordered,
    generate_text,
    create_indexed_df,
)


def fit_classifier_chain(
    term_presence: np.ndarray, labels: np.ndarray
) -> ClassifierChain:
    terms, rows = np.nonzero(term_presence.T)
    matrix = TermMatrix(rows, terms, np.ones(len(rows)), *term_presence.shape)
    folds = np.arange(len(labels)) % 5
    vocabulary = HashIndex(np.arange(term_presence.shape[1], dtype=np.uint64))
    return ClassifierChain.fit(
        ["first", "second"], vocabulary, matrix, labels.astype(float), folds
    )


def test_predictions_match_held_out_labels(spark, datasets):
    docs_df, labels_df = (
        read_table(spark, datasets("sf0.1").folder, name)
        for name in ("documents", "labels")
    )
    chain = fit_toxicity_model(docs_df, labels_df.filter("doc_id % 4 > 0"))
    scored_df = score_toxicity(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), chain
    )
    flag_rate_by_label = dict(
        scored_df.groupBy("toxic").agg(F.avg(F.col("is_toxic").cast("int"))).collect()
    )
    assert flag_rate_by_label[1] >= 0.85 and flag_rate_by_label[0] <= 0.01


def test_distinguishes_categories_and_does_not_flag_edge_cases(spark):
    texts = [
        f"{generate_text(20, n)} {['idiot', 'scum', '', '', ''][n % 5]}"
        for n in range(200)
    ]
    labels_df = spark.range(-5, 200).selectExpr(
        "id as doc_id", "if(id = 7, null, int(id % 5 < 2)) as toxic"
    )
    chain = fit_toxicity_model(create_indexed_df(spark, texts), labels_df)
    test_df = create_indexed_df(
        spark,
        [
            "“IDIOT”",
            "such scum.",
            VERY_LONG_TEXT + " idiot" * 500,
            VERY_LONG_TEXT,
            *EDGE_CASE_TEXTS,
        ],
    )
    rows = collect_ordered(
        score_toxicity(test_df, chain), "insult_score", "contempt_score", "is_toxic"
    )
    predictions = [
        (insult > 0.5, contempt > 0.5, is_toxic) for insult, contempt, is_toxic in rows
    ]
    assert predictions[:3] == [
        (True, False, True),
        (False, True, True),
        (True, False, True),
    ]
    assert set(predictions[3:]) == {(False, False, False)}


def test_flags_no_documents_without_labels(spark):
    docs_df = create_indexed_df(spark, ["idiot", None])
    chain = fit_toxicity_model(
        docs_df, spark.createDataFrame([], "doc_id bigint, toxic int")
    )
    assert (
        collect_ordered(score_toxicity(docs_df, chain), "toxic_score", "is_toxic")
        == [(0.5, False)] * 2
    )


def test_sparsely_labelled_category_relies_on_previous_classifier():
    term_presence = np.random.default_rng(0).random((3000, 60)) < 0.005
    labels = np.column_stack([term_presence.any(axis=1)] * 2).astype(float)
    labels[60:, 1] = np.nan
    second_classifier = fit_classifier_chain(term_presence, labels).links[1]
    assert (
        second_classifier.input_weights[1] > 4
        and not second_classifier.term_weights.any()
    )


def test_overfitted_classifier_gets_low_downstream_weight():
    rng = np.random.default_rng(0)
    noise = rng.random(600) < 0.3
    first_classifier, second_classifier = fit_classifier_chain(
        rng.random((600, 3000)) < 0.01, np.column_stack([noise, noise])
    ).links
    assert (
        np.count_nonzero(first_classifier.term_weights) > 10
        and abs(second_classifier.input_weights[1]) < 1.5
    )
