"""Abstract base class for anomaly detection models."""

from abc import ABC, abstractmethod
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame

from quotewatch.detectors.points import Points
from quotewatch.detectors.settings import Settings


class Model(ABC):
    """Fitted per-series models for one detection method, stored in DataFrames.

    Scores are written to ``<prefix>_score``; higher means more anomalous. The column named by ``cutoff_basis``
    holds the training rows' values used to compute each series' ``<prefix>_cutoff``. ``details`` lists
    additional output columns.
    """

    cutoff_basis: str
    details: tuple[str, ...] = ()

    @staticmethod
    @abstractmethod
    def score_short_series(
        features: np.ndarray, draws: np.ndarray, settings: Settings
    ) -> dict[str, np.ndarray]:
        """Fit and score one key-sorted series in a single task; return its score, cutoff and detail columns."""

    @classmethod
    @abstractmethod
    def fit(cls, points: Points, settings: Settings) -> Self:
        """Fit series of any length using distributed training."""

    @abstractmethod
    def score_new(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Score ``df``, which has at most ``n_rows`` rows with ``row_id``, ``features`` and a fitted ``series``."""

    def score_fitted(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Add scores and the cutoff basis to ``df``, which must be the data the model was just trained on."""
        return self.score_new(df, n_rows)

    @abstractmethod
    def to_tables(self, features: list[str]) -> dict[str, DataFrame]:
        """Serialize the model to tables for saving."""

    @classmethod
    @abstractmethod
    def from_tables(
        cls, tables: dict[str, DataFrame], features: list[str], settings: Settings
    ) -> Self:
        """Rebuild the model from its saved tables."""

    @staticmethod
    def cutoff_position(n_rows: Column, contamination: float) -> Column:
        """Return the cutoff's zero-based fractional index in a series' values, sorted ascending."""
        return (1 - contamination) * (n_rows - 1)

    @staticmethod
    def verdict(score: Column, cutoff: Column) -> tuple[Column, Column, Column]:
        """Return the output score, cutoff and anomaly flag."""
        return score, cutoff, score > cutoff
