"""Market-feed ETL and distributed anomaly detection on Apache Spark."""

import sys

from pyspark import cloudpickle

from quotewatch.detectors.detect import FittedDetector, detect, fit
from quotewatch.detectors.settings import Settings
from quotewatch.detectors.store import SavedDetector
from quotewatch.detectors.tables import detect_table, train
from quotewatch.plans.dispatch import find_anomalies
from quotewatch.plans.hourly import run_cycle
from quotewatch.session import build_session
from quotewatch.sources.warehouse import Warehouse

__version__ = "0.1.0"

__all__ = [
    "FittedDetector",
    "SavedDetector",
    "Settings",
    "Warehouse",
    "build_session",
    "detect",
    "detect_table",
    "find_anomalies",
    "fit",
    "run_cycle",
    "train",
]

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
