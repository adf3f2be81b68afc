"""Find each row's nearest neighbours, excluding itself, and identify them by the input table's keys.

The search works on row IDs. If the ID-to-key lookup is small enough, it is broadcast. Otherwise, joining every
pair would shuffle k times the table, so each key is joined only to the blocks whose lists reference its row.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.detectors.arrays import flatten_list_column, list_column, with_columns
from quotewatch.detectors.groups import cogroup, get_schema_ddl
from quotewatch.detectors.neighbours.search import NeighbourSearch, radius
from quotewatch.detectors.parcels import pack_neighbour_lists, unpack
from quotewatch.detectors.points import Points, feature_rows
from quotewatch.detectors.settings import DEFAULT_SETTINGS, Settings
from quotewatch.operators.skew import join_lookup, fits_broadcast, with_join_hint
from quotewatch.session import checkpoint, estimate_task_count


def nearest_neighbours(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per valid row and ``rank``, with both keys (``neighbour_<name>``) and their ``distance``."""
    # Assigning row IDs may shuffle the data, so select only the keys and features first.
    key_struct = F.struct(*[F.col("source")[name].alias(name) for name in key]).alias(
        "source"
    )
    points = Points.of(
        feature_rows(df, key, features, settings).select(key_struct, "features"), key
    )
    knn_df = _find_neighbours_excluding_self(points, settings)
    keys = points.frame.select("row_id", "source.*")
    if not fits_broadcast(keys, points.n_rows):
        return _build_pairs_by_block(knn_df, points, key)
    knn_df = knn_df.drop("block").join(with_join_hint(keys, points.n_rows), "row_id")
    pairs = knn_df.select(
        *key, "distances", F.posexplode("neighbours").alias("place", "row_id")
    ).select(
        *key,
        (F.col("place") + 1).alias("rank"),
        "row_id",
        F.get("distances", "place").alias("distance"),
    )
    neighbour_key_cols = [f"neighbour_{name}" for name in key]
    pairs = join_lookup(
        pairs, keys.toDF("row_id", *neighbour_key_cols), ["row_id"], points.n_rows
    )
    return pairs.select(*key, "rank", *neighbour_key_cols, "distance")


def neighbour_lists(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each valid row's ``neighbour_ids``, nearest first, and the distance to the farthest as ``radius``.

    ``key`` must be a single integer column.
    """
    df = df.withColumn(key, F.col(key).cast("bigint"))
    knn_df = _find_neighbours_excluding_self(
        Points.of(feature_rows(df, [key], features, settings), [key]), settings
    )
    return knn_df.select("row_id", "neighbours", radius()).toDF(
        key, "neighbour_ids", "radius"
    )


def exclude_self_neighbours(knn_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Remove each training row from its own neighbour list, or drop the last entry if duplicates displaced it."""
    n_neighbours = F.size("neighbours") - 1
    # All distances up to the row's own position are 0, so dropping the first distance is equivalent.
    return knn_df.select(
        *passthrough_cols,
        "row_id",
        F.slice(F.array_remove("neighbours", F.col("row_id")), 1, n_neighbours).alias(
            "neighbours"
        ),
        F.slice("distances", 2, n_neighbours).alias("distances"),
    )


def _find_neighbours_excluding_self(points: Points, settings: Settings) -> DataFrame:
    return exclude_self_neighbours(
        NeighbourSearch.among(
            points, settings.neighbours + 1, settings.recall
        ).for_fitted(points),
        "block",
    )


def _build_pairs_by_block(
    knn_df: DataFrame, points: Points, key: Sequence[str]
) -> DataFrame:
    """Cogroup each block's neighbour lists with the keys they reference before exploding them into pairs."""
    packed_df = checkpoint(pack_neighbour_lists(knn_df))
    referenced_ids = packed_df.select(
        "block", F.explode(F.array_union("owners", "named")).alias("row_id")
    )
    keys = join_lookup(
        referenced_ids,
        points.frame.select("row_id", "source"),
        ["row_id"],
        points.n_rows,
    )
    schema = (
        get_schema_ddl(keys.selectExpr("source", "array(source) as neighbours"))
        + ", distances array<double>"
    )
    n_tasks = estimate_task_count(knn_df.sparkSession, points.n_rows)
    keyed_df = cogroup(
        packed_df.select("block", "parcel"),
        keys,
        ["block"],
        _map_row_ids_to_keys,
        schema,
        n_tasks,
    )
    return keyed_df.select(
        "source", "distances", F.posexplode("neighbours").alias("place", "neighbour")
    ).select(
        "source.*",
        (F.col("place") + 1).alias("rank"),
        *[F.col("neighbour")[name].alias(f"neighbour_{name}") for name in key],
        F.get("distances", "place").alias("distance"),
    )


def _map_row_ids_to_keys(parcels: pa.Table, keys: pa.Table) -> pa.Table:
    """Return one block's lists with each row's key in ``source`` and the IDs in ``neighbours`` replaced by keys."""
    knn = pa.concat_tables(
        map(unpack, parcels["parcel"].to_pylist()), promote_options="permissive"
    )
    row_keys, neighbour_keys = (
        keys["source"].take(pc.index_in(row_ids, keys["row_id"])).combine_chunks()
        for row_ids in (knn["row_id"], flatten_list_column(knn, "neighbours"))
    )
    lengths = pc.list_value_length(knn["neighbours"]).to_numpy()
    return with_columns(
        knn, source=row_keys, neighbours=list_column(neighbour_keys, lengths)
    )
