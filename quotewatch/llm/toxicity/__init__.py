"""Toxicity scoring with a chain of linear classifiers."""

from quotewatch.llm.toxicity.chain import ClassifierChain
from quotewatch.llm.toxicity.scoring import (
    fit_chain,
    fit_toxicity_model,
    score_toxicity,
)

__all__ = ["ClassifierChain", "fit_chain", "fit_toxicity_model", "score_toxicity"]
