"""Persistence of fitted detectors as Parquet tables, for inspection and scoring in later jobs."""

import uuid
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quotewatch.detectors.detect import MODELS, FittedDetector
from quotewatch.detectors.settings import Settings
from quotewatch.operators.features import FeaturePreprocessor
from quotewatch.session import run_concurrently
from quotewatch.sources.files import CommitLog
from quotewatch.sources.warehouse import Warehouse


class MissingModelError(ValueError):
    """Raised when no detector has been saved under the given name."""


class SavedDetector:
    """A named storage location for a detector in a warehouse. Each save atomically replaces all of its tables."""

    def __init__(self, warehouse: Warehouse, name: str):
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a valid model name.")
        self._spark = warehouse.spark
        self._folder = f"{warehouse.root}/_models/{name}"
        self._log = CommitLog(warehouse.files, self._folder)

    def exists(self) -> bool:
        """Return whether a detector has been saved under this name."""
        return self._log.latest() is not None

    def save(self, detector: FittedDetector) -> None:
        """Save the model tables and cutoffs with the feature list, settings, imputation values and scaling."""
        previous_commit = self._log.latest()
        version = uuid.uuid4().hex
        tables = {"cutoffs": detector.cutoffs}
        for method, model in detector.models.items():
            tables.update(
                {
                    f"{method}/{name}": table
                    for name, table in model.to_tables(detector.features).items()
                }
            )
        writes = [
            partial(table.write.parquet, f"{self._folder}/{version}/{name}")
            for name, table in tables.items()
        ]
        run_concurrently(self._spark, writes)
        self._log.commit(
            {
                "number": previous_commit["number"] + 1 if previous_commit else 1,
                "version": version,
                "features": detector.features,
                "by": detector.by,
                "settings": asdict(detector.settings),
                "n_series": detector.n_series,
                "preparation": detector.preparation and asdict(detector.preparation),
                "methods": list(detector.models),
                "tables": {
                    name: table.schema.jsonValue() for name, table in tables.items()
                },
            }
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the saved tables by name, such as ``cutoffs`` and ``isolation_forest/nodes``."""
        return self._read(self._record())

    def load(self) -> FittedDetector:
        """Load the latest saved detector without refitting."""
        commit = self._record()
        tables = self._read(commit)
        settings = Settings(**commit["settings"])
        models = {}
        for method in commit["methods"]:
            model_tables = {
                name.split("/")[1]: df
                for name, df in tables.items()
                if name.startswith(f"{method}/")
            }
            models[method] = MODELS[method].from_tables(
                model_tables, commit["features"], settings
            )
        preprocessor = (
            FeaturePreprocessor(**commit["preparation"])
            if commit.get("preparation")
            else None
        )
        return FittedDetector(
            commit["features"],
            commit["by"],
            settings,
            models,
            tables["cutoffs"],
            commit["n_series"],
            preprocessor,
        )

    def _record(self) -> dict:
        commit = self._log.latest()
        if commit is None:
            raise MissingModelError(f"No detector is saved in {self._folder}.")
        return commit

    def _read(self, commit: dict) -> dict[str, DataFrame]:
        version_path = f"{self._folder}/{commit['version']}"
        return {
            name: self._spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{version_path}/{name}"
            )
            for name, schema in commit["tables"].items()
        }
