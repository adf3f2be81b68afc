"""Detector configuration and hyperparameters."""

from dataclasses import dataclass

from quotewatch.operators.contamination import DEFAULT_CONTAMINATION
from quotewatch.operators.sampling import SEED

# Maps each method name to the prefix of its output columns.
PREFIXES = {"isolation_forest": "forest", "lof": "lof", "ocsvm": "svm"}
METHODS = tuple(PREFIXES)

SVM_SOLVERS = ("landmarks", "exact")


class UnknownMethodError(ValueError):
    """Raised when the requested detection method is not supported."""


@dataclass(frozen=True)
class Settings:
    """Detector selection and hyperparameters. These determine the algorithm; table size only affects where it runs.

    Attributes:
        methods: Any of ``isolation_forest``, ``lof`` and ``ocsvm`` (case-insensitive).
        contamination: Fraction of training rows to flag; also the one-class SVM's nu.
        seed: Seed for all random sampling.
        trees: Number of trees per isolation forest.
        tree_rows: Number of rows sampled per tree.
        neighbours: Number of neighbours used by the local outlier factor (LOF).
        novelty: Whether LOF scores training rows as if they were new, so that each row is one of its own
            neighbours. If False, classic LOF is used.
        recall: Fraction of true neighbours that the search must find; 1 means exact search.
        svm_solver: ``landmarks`` approximates the one-class SVM in linear time. ``exact`` solves it to
            convergence, and rejects any series that is too long for a single task.
        svm_tolerance: Maximum fraction of the kernel left unexplained by the landmarks, as a weighted average
            over all rows. Fitting fails if this tolerance cannot be met.
        clamp: Whether to clamp features too large to square to the maximum safe magnitude instead of failing.
        short_series_rows: Maximum series length to fit in a single task; longer series are distributed across tasks.
    """

    methods: tuple[str, ...] = METHODS
    contamination: float = DEFAULT_CONTAMINATION
    seed: int = SEED
    trees: int = 100
    tree_rows: int = 256
    neighbours: int = 20
    novelty: bool = True
    recall: float = 1.0
    svm_solver: str = "landmarks"
    svm_tolerance: float = 0.1
    clamp: bool = False
    short_series_rows: int = 20_000

    def __post_init__(self) -> None:
        methods = tuple(dict.fromkeys(method.lower() for method in self.methods))
        if not methods or not set(methods) <= set(METHODS):
            raise UnknownMethodError(
                f"Unknown detection method in {self.methods}; choose from {', '.join(METHODS)}."
            )
        if not 0 < self.contamination <= 0.5 or not 0 < self.recall <= 1:
            raise ValueError("contamination must lie in (0, 0.5] and recall in (0, 1].")
        if self.trees < 1 or self.tree_rows < 2 or self.neighbours < 1:
            raise ValueError(
                "At least one tree, two rows per tree and one neighbour are needed."
            )
        if self.svm_solver not in SVM_SOLVERS:
            raise ValueError(
                f"Unknown solver {self.svm_solver!r}; choose from {', '.join(SVM_SOLVERS)}."
            )
        object.__setattr__(self, "methods", methods)


DEFAULT_SETTINGS = Settings()
WITH_EXACT_SVM = Settings(svm_solver="exact")
FOREST = Settings(methods=("isolation_forest",))
NOVELTY_LOF = Settings(methods=("lof",))
CLASSIC_LOF = Settings(methods=("lof",), novelty=False)
SVM = Settings(methods=("ocsvm",))
