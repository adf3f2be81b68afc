"""Apply per-series or per-cell models to their rows, using a broadcast or a cogroup."""

from collections.abc import Callable, Iterator
from functools import cached_property
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quotewatch.detectors.arrays import positions_by_label, row_to_dict
from quotewatch.detectors.groups import cogroup_in_slices, get_schema_ddl, map_chunks
from quotewatch.session import checkpoint_measured

# Models are broadcast only if both their count and their total size are within these limits.
BROADCAST_MODELS = 1000
BROADCAST_MODEL_BYTES = 64 << 20

# Unshuffled partitions contain a mix of all keys, so a task buffers this many bytes per model before grouping by key.
CHUNK_BYTES_PER_MODEL = 32 << 10

ModelFunction = Callable[[dict[str, Any] | None, pa.Table], pa.Table]


class ModelTable:
    """A materialised table with one row per ``key``, each storing a model of bounded size in array columns.

    The number of models grows with the data, so their total size is measured. Small tables are broadcast
    to avoid a shuffle; larger ones are cogrouped with slices of the input rows.
    If ``is_single`` is set, the table has at most one model and is collected directly, without a checkpoint.
    """

    def __init__(
        self,
        frame: DataFrame,
        key: str,
        is_single: bool = False,
        **metric_exprs: Column
    ):
        array_cols = [
            field.name
            for field in frame.schema
            if isinstance(field.dataType, ArrayType)
        ]
        metric_exprs |= {name: F.sum(F.size(name)) for name in array_cols}
        if is_single:
            self._fetched, metrics = _collect_with_metrics(
                frame, rows=F.count("*"), **metric_exprs
            )
        else:
            self.frame, metrics = checkpoint_measured(frame, **metric_exprs)
        self.key = key
        self.measured = metrics
        self._spark = frame.sparkSession
        self._schema = frame.schema
        self.lengths: dict[str, int] = {name: metrics[name] or 0 for name in array_cols}
        self._n_models = metrics["rows"]
        self._broadcast = None
        if (
            self._n_models <= BROADCAST_MODELS
            and 8 * sum(self.lengths.values()) <= BROADCAST_MODEL_BYTES
        ):
            models = self._fetched if is_single else self.frame.toArrow()
            model_dicts = [row_to_dict(models, i) for i in range(models.num_rows)]
            self._broadcast = frame.sparkSession.sparkContext.broadcast(
                (models[key].combine_chunks(), model_dicts)
            )

    @cached_property
    def frame(self) -> DataFrame:
        """The models as a DataFrame with truncated lineage."""
        return self._spark.createDataFrame(self._fetched, self._schema)

    def apply(
        self,
        rows: DataFrame,
        model_fn: ModelFunction,
        schema: str,
        chunk_bytes: int = 0,
    ) -> DataFrame:
        """Call ``model_fn(model, batch)`` on non-empty batches that share a model (None for unmatched rows).

        Args:
            rows: Input rows with the key column and a ``row_id``.
            model_fn: Returns a table matching ``schema``.
            schema: The output schema as a DDL string.
            chunk_bytes: Buffer batches up to this size first, for functions that aggregate their input.
        """
        key, broadcast = self.key, self._broadcast

        def apply_to_partition(chunks: Iterator[pa.Table]) -> Iterator[pa.Table]:
            keys, models = broadcast.value
            for chunk in chunks:
                model_indices = pc.index_in(chunk[key], keys).fill_null(-1).to_numpy()
                for row_indices in positions_by_label(model_indices):
                    model_idx = model_indices[row_indices[0]]
                    batch = (
                        chunk
                        if len(row_indices) == len(model_indices)
                        else chunk.take(row_indices)
                    )
                    yield model_fn(models[model_idx] if model_idx >= 0 else None, batch)

        def apply_to_slice(batch: pa.Table, model: pa.Table) -> pa.Table:
            return model_fn(row_to_dict(model, 0) if model.num_rows else None, batch)

        if broadcast is not None:
            return map_chunks(
                rows,
                apply_to_partition,
                schema,
                max(chunk_bytes, self._n_models * CHUNK_BYTES_PER_MODEL),
            )
        rows, metrics = checkpoint_measured(rows)
        return cogroup_in_slices(
            rows,
            self.frame,
            key,
            apply_to_slice,
            schema,
            metrics["rows"],
            self._n_models,
        )

    def extend(
        self, rows: DataFrame, model_fn: ModelFunction, *extra_fields: str
    ) -> DataFrame:
        """Like ``apply``, for a function that appends the columns ``extra_fields`` (DDL strings) to its input."""
        return self.apply(
            rows, model_fn, ", ".join([get_schema_ddl(rows), *extra_fields])
        )


def _collect_with_metrics(
    frame: DataFrame, **metric_exprs: Column
) -> tuple[pa.Table, dict[str, Any]]:
    observation = Observation()
    table = frame.observe(
        observation, *[expr.alias(name) for name, expr in metric_exprs.items()]
    ).toArrow()
    return table, observation.get
