"""A classifier chain (Read et al., 2011) of sparse logistic regressions over term features.

Each link predicts one category from the terms and from the probabilities of all earlier links. Training uses
out-of-fold probabilities to avoid label leakage, so each link weights its predecessors according to how well
they perform on unseen texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quotewatch.llm.arrays import HashIndex, lengths_to_offsets
from quotewatch.llm.boosting import sigmoid

# A term enters the model once its gradient exceeds 1 (one row's worth) plus this many standard deviations of noise.
ENTRY_THRESHOLD_STDDEVS = 1.5
RIDGE_PENALTY = 0.02
N_SWEEPS = 12
STEPS_ON_ENTRY = 6
MAX_STEP_SIZE = 2.0


@dataclass(frozen=True)
class TermMatrix:
    """A sparse document-term matrix in coordinate (COO) format, sorted by term."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    n_rows: int
    n_terms: int

    def of_rows(self, row_mask: np.ndarray) -> "TermMatrix":
        """Select rows with a boolean mask."""
        entry_mask = row_mask[self.rows]
        new_indices = np.cumsum(row_mask) - 1
        return TermMatrix(
            new_indices[self.rows[entry_mask]],
            self.terms[entry_mask],
            self.values[entry_mask],
            int(row_mask.sum()),
            self.n_terms,
        )


@dataclass(frozen=True)
class Link:
    """A logistic regression with weights for the terms, the intercept and each earlier link's probability."""

    term_weights: np.ndarray
    input_weights: np.ndarray

    def predict(self, matrix: TermMatrix, inputs: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row."""
        term_margins = np.bincount(
            matrix.rows, matrix.values * self.term_weights[matrix.terms], matrix.n_rows
        )
        return sigmoid(term_margins + inputs @ self.input_weights)

    @classmethod
    def fit(cls, matrix: TermMatrix, inputs: np.ndarray, labels: np.ndarray) -> "Link":
        """Fit by coordinate descent, adding the strongest terms first to exclude spuriously correlated ones.

        Weights on earlier categories are kept non-negative, as out-of-fold errors would create a spurious
        negative correlation.
        """
        link = cls(np.zeros(matrix.n_terms), np.zeros(inputs.shape[1]))
        margins = np.zeros(matrix.n_rows)
        term_offsets = lengths_to_offsets(
            np.bincount(matrix.terms, minlength=matrix.n_terms)
        )
        variance = np.bincount(matrix.terms, matrix.values**2, matrix.n_terms) * (
            labels.var() if len(labels) else 0
        )
        entry_thresholds = 1 + ENTRY_THRESHOLD_STDDEVS * np.sqrt(variance)

        def update_weight(
            weights: np.ndarray,
            index: int,
            rows: np.ndarray | slice,
            values: np.ndarray,
        ) -> None:
            probs = sigmoid(margins[rows])
            gradient = values @ (labels[rows] - probs) - RIDGE_PENALTY * weights[index]
            step = np.clip(
                gradient / (values**2 @ (probs * (1 - probs)) + RIDGE_PENALTY),
                -MAX_STEP_SIZE,
                MAX_STEP_SIZE,
            )
            if weights is link.input_weights and index:
                step = max(step, -weights[index])
            weights[index] += step
            margins[rows] += step * values

        for sweep in range(N_SWEEPS):
            for index in list(range(inputs.shape[1])) * (
                1 if sweep else STEPS_ON_ENTRY
            ):
                update_weight(link.input_weights, index, slice(None), inputs[:, index])
            residuals = (labels - sigmoid(margins))[matrix.rows]
            scaled_gradients = (
                np.bincount(matrix.terms, matrix.values * residuals, matrix.n_terms)
                / entry_thresholds
            )
            candidates = np.flatnonzero(
                (scaled_gradients > 1) | (link.term_weights != 0)
            )
            for term in candidates[
                np.argsort(-scaled_gradients[candidates], kind="stable")
            ]:
                rows, values = (
                    array[term_offsets[term] : term_offsets[term + 1]]
                    for array in (matrix.rows, matrix.values)
                )
                if link.term_weights[term]:
                    update_weight(link.term_weights, term, rows, values)
                elif (
                    values @ (labels[rows] - sigmoid(margins[rows]))
                    > entry_thresholds[term]
                ):
                    for _ in range(STEPS_ON_ENTRY):
                        update_weight(link.term_weights, term, rows, values)
        return link


@dataclass(frozen=True)
class ClassifierChain:
    """A multi-label classifier with one link per category, in prediction order, over a vocabulary of term hashes."""

    categories: tuple[str, ...]
    vocabulary: HashIndex
    links: tuple[Link, ...]

    @classmethod
    def fit(
        cls,
        categories: Sequence[str],
        vocabulary: HashIndex,
        matrix: TermMatrix,
        labels: np.ndarray,
        folds: np.ndarray,
    ) -> "ClassifierChain":
        """Fit on one column of 0/1 ``labels`` per category; each link skips rows where its label is NaN."""
        inputs, links = np.ones((matrix.n_rows, 1)), []
        for targets in labels.T:

            def fit_link(train_mask: np.ndarray) -> Link:
                train_mask = train_mask & ~np.isnan(targets)
                return Link.fit(
                    matrix.of_rows(train_mask), inputs[train_mask], targets[train_mask]
                )

            links.append(fit_link(np.ones(len(targets), bool)))
            if len(links) < len(categories):
                out_of_fold = np.empty(len(targets))
                for fold in np.unique(folds):
                    holdout_mask = folds == fold
                    out_of_fold[holdout_mask] = fit_link(~holdout_mask).predict(
                        matrix.of_rows(holdout_mask), inputs[holdout_mask]
                    )
                inputs = np.column_stack([inputs, out_of_fold])
        return cls(tuple(categories), vocabulary, tuple(links))

    def predict(self, matrix: TermMatrix) -> np.ndarray:
        """Return one column of probabilities for each category."""
        inputs = np.ones((matrix.n_rows, 1))
        for link in self.links:
            inputs = np.column_stack([inputs, link.predict(matrix, inputs)])
        return inputs[:, 1:]
