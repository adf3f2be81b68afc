"""Fits a classifier chain on a bounded labelled sample and scores all documents with it in one pass."""

import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.arrays import flatten_list_column, list_column
from quotewatch.functions.names import column, quoted
from quotewatch.llm.arrays import HashIndex
from quotewatch.llm.frames import (
    labelled_sample,
    broadcast_model,
    text_or_empty,
    with_arrow_columns,
)
from quotewatch.llm.toxicity.chain import ClassifierChain, TermMatrix
from quotewatch.llm.toxicity.terms import Terms
from quotewatch.session import checkpoint_measured

# Upper limits on the number of labelled documents and vocabulary terms used for training.
MAX_TRAINING_ROWS = 20_000
VOCABULARY_SIZE = 4_096
N_FOLDS = 5

# A term must reach this odds ratio for at least one category, which filters out common words.
MIN_ODDS_RATIO = 3

# Keywords used to derive subcategory labels for documents that are only labelled as toxic.
CATEGORY_CUES = {
    "insult": ("clown", "dumb", "fool", "idiot", "imbecile", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "loser",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "hostility": ("destroy", "hate", "hurt", "kill", "shut up"),
}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    cues: Mapping[str, Sequence[str]] = CATEGORY_CUES,
    max_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ClassifierChain:
    """Fit a classifier chain on at most ``max_rows`` labelled documents.

    Args:
        docs: Input documents.
        labels: Document IDs and a 0/1 column per category. Null labels and unmatched IDs are ignored.
        categories: Label columns in prediction order. The last one is the overall toxicity label.
        cues: Keywords for additional categories, which are predicted first. A training document is positive for
            one if its last label is 1 and it contains a keyword. Scoring uses only the fitted model, not the keywords.
        max_rows: Maximum training sample size.
        id_column: Join key between ``docs`` and ``labels``.
        text_column: Name of the text column in ``docs``.
    """
    label_flags = [(column(name).cast("double") > 0).alias(name) for name in categories]
    valid_labels = labels.select(column(id_column), *label_flags).dropna(
        how="all", subset=list(categories)
    )
    sample = labelled_sample(docs, valid_labels, max_rows, id_column, text_column)
    weak_labels = {
        name: column(categories[-1])
        & F.col("text").rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b")
        for name, words in cues.items()
        if name not in categories
    }
    return fit_chain(
        sample.select("*", *[flag.alias(name) for name, flag in weak_labels.items()]),
        [*weak_labels, *categories],
    )


def fit_chain(
    sample: DataFrame,
    categories: Sequence[str],
    max_terms: int = VOCABULARY_SIZE,
    n_folds: int = N_FOLDS,
) -> ClassifierChain:
    """Fit a chain on a bounded ``sample`` with ``text`` and a boolean column for each category.

    Spark counts the terms and selects the ``max_terms`` most strongly associated with any category; only their
    occurrences are collected. Identical texts share a fold. An empty sample gives a chain that always predicts 0.5.
    """
    label_columns = [f"label_{i}" for i in range(len(categories))]
    train_df = sample.select("text", F.xxhash64("text"), *map(column, categories)).toDF(
        "text", "text_hash", *label_columns
    )
    train_df, base_rates = checkpoint_measured(
        train_df, **{name: F.avg(F.col(name).cast("int")) for name in label_columns}
    )
    vocabulary = HashIndex(
        _select_positive_terms(
            train_df,
            {name: base_rates[name] or 0.0 for name in label_columns},
            max_terms,
        )
    )

    def extract_features(texts: pa.Array) -> dict:
        matrix = Terms(texts).matrix(vocabulary)
        order = np.argsort(matrix.rows, kind="stable")
        counts = np.bincount(matrix.rows, minlength=len(texts))
        return {
            "terms": list_column(matrix.terms[order], counts),
            "values": list_column(matrix.values[order], counts),
        }

    features_df = with_arrow_columns(
        train_df,
        extract_features,
        "terms array<bigint>, values array<double>",
        F.col("text"),
    )
    table = (
        features_df.drop("text")
        .toArrow()
        .sort_by([(name, "ascending") for name in ("text_hash", *label_columns)])
    )
    entries = pc.list_parent_indices(table["terms"]).to_numpy(), *(
        flatten_list_column(table, name) for name in ("terms", "values")
    )
    term_order = np.argsort(entries[1], kind="stable")
    matrix = TermMatrix(
        *(array[term_order] for array in entries),
        table.num_rows,
        len(vocabulary.hashes),
    )
    labels = np.column_stack(
        [table[name].cast(pa.float64()).to_numpy() for name in label_columns]
    )
    return ClassifierChain.fit(
        categories, vocabulary, matrix, labels, table["text_hash"].to_numpy() % n_folds
    )


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``<category>_score`` for each category, and set ``is_toxic`` if the last score exceeds ``threshold``.

    Scoring is case-insensitive and does not truncate texts. A null or empty text has no terms and gets the same
    scores as any other text with no vocabulary terms.
    """
    broadcast_chain = broadcast_model(docs.sparkSession, chain)
    score_columns = [f"{category}_score" for category in chain.categories]

    def score_batch(texts: pa.Array) -> dict:
        scores = broadcast_chain.value.predict(
            Terms(texts).matrix(broadcast_chain.value.vocabulary)
        )
        return dict(zip(score_columns, scores.T)) | {
            "is_toxic": scores[:, -1] > threshold
        }

    schema = ", ".join(
        [
            "is_toxic boolean",
            *(
                f"{quoted(name)} double"
                for name in [score_columns[-1], *score_columns[:-1]]
            ),
        ]
    )
    return with_arrow_columns(
        docs, score_batch, schema, F.make_valid_utf8(text_or_empty(text_column))
    )


def _select_positive_terms(
    train_df: DataFrame, base_rates: Mapping[str, float], max_terms: int
) -> np.ndarray:
    """Return up to ``max_terms`` terms overrepresented in positive documents, ranked by log-likelihood ratio."""

    def log_likelihood_ratio(name: str, rate: float) -> Column:
        positive = F.col(name)
        negative = F.col("n") - F.col(name)
        n = F.col("n")
        contributions = [
            count * F.log(count / (n * prior))
            for count, prior in ((positive, rate), (negative, 1 - rate))
        ]
        is_associated = (positive > 1) & (
            positive * (1 - rate) >= MIN_ODDS_RATIO * negative * rate
        )
        return F.when(
            is_associated, contributions[0] + F.coalesce(contributions[1], F.lit(0))
        )

    terms_df = with_arrow_columns(
        train_df,
        lambda texts: {"terms": Terms(texts).distinct()},
        "terms array<bigint>",
        F.col("text"),
    )
    occurrences = terms_df.select(F.explode("terms").alias("term"), *base_rates)
    counts = occurrences.groupBy("term").agg(
        F.count("*").alias("n"), *[F.count_if(name).alias(name) for name in base_rates]
    )
    scores = [
        log_likelihood_ratio(name, rate)
        for name, rate in base_rates.items()
        if 0 < rate < 1
    ]
    scored = counts.select(
        "term", F.array_max(F.array(F.lit(0.0), *scores)).alias("score")
    ).filter("score > 0")
    return (
        scored.orderBy(F.desc("score"), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
        .view(np.uint64)
    )
