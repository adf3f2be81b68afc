"""Groups near duplicates by exact set deduplication, LSH banding, candidate verification and connected components.

A bucket of n documents is never expanded into all pairs. Each member is compared with the bucket's pivot, which
connects a cluster of duplicates in n comparisons, and ``contested`` handles the buckets left unresolved. Shingles
are stored and shuffled only for documents that share a bucket, and no sketches, edges or components are
collected to the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewatch.detectors.arrays import list_column
from quotewatch.functions.names import column
from quotewatch.llm.frames import (
    broadcast_model,
    shuffle_join,
    unused_column_name,
    text_or_empty,
    with_arrow_columns,
)
from quotewatch.llm.near_duplicates.components import ConnectedComponents
from quotewatch.llm.near_duplicates.contested import find_cross_component_links
from quotewatch.llm.near_duplicates.sketches import (
    SKETCH_SCHEMA,
    MinHash,
    Sketcher,
    shingle_sets,
)
from quotewatch.operators.skew import measure_and_join_lookup, salt_hot_keys
from quotewatch.session import checkpoint

# Approximate limit on the number of sets a task compares with a single pivot.
PAIRS_PER_TASK = 1_000

SET_KEY_COLUMNS = ["n_shingles", "set_sum", "set_check"]


def group_near_duplicates(
    docs: DataFrame,
    settings: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose word shingle sets are similar, directly or transitively.

    Text is split on ASCII whitespace, with A-Z lower-cased. A null or empty text has an empty set and never
    matches. Rows with a null id never match either, and are kept. Ids must be integers. Duplicate rows get the
    same result; if an id has several texts, the lexicographically greatest is compared. Every match is verified
    on the full sets, with shingles identified by 64-bit hashes. ``docs`` is read twice and must not change.

    Returns:
        One row per input row with only its id, ``n_shingles``, ``component_id`` (the smallest id in its group)
        and ``kept`` (whether its id equals ``component_id``).
    """
    texts = docs.select(
        column(id_column).cast("bigint").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    sketcher = broadcast_model(docs.sparkSession, Sketcher(settings))
    sketches = checkpoint(
        with_arrow_columns(
            texts, lambda chunk: sketcher.value(chunk), SKETCH_SCHEMA, F.col("text")
        ).drop("text")
    )
    nodes = _deduplicate_sets(sketches)
    members = _bucket_members(nodes)
    node_shingles = _compute_shingle_sets(
        texts, members.select("node").distinct(), settings
    )
    non_pivots = _with_pivots(members)
    components = ConnectedComponents(_pivot_links(non_pivots, node_shingles, settings))
    if (
        extra_edges := find_cross_component_links(
            non_pivots, node_shingles, components, settings
        )
    ) is not None:
        components = ConnectedComponents(components.links.union(extra_edges))
    roots = components.label(nodes.drop("buckets"), "node", "root")
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    result_columns = component_id.alias("component_id"), F.col("id").eqNullSafe(
        component_id
    ).alias("kept")
    return shuffle_join(sketches, roots, SET_KEY_COLUMNS, "left").select(
        F.col("id").alias(id_column), "n_shingles", *result_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per near-duplicate group, plus all rows with a null id, with the same columns as ``docs``."""
    join_key = unused_column_name(docs, "id")
    n_kept_column = unused_column_name(docs, "n_kept")
    doc_id = column(id_column).cast("bigint")
    groups = group_near_duplicates(
        docs.select(doc_id.alias(join_key), column(text_column).alias("text")),
        settings,
        join_key,
    )
    counts_by_id = (
        groups.dropna()
        .groupBy(join_key)
        .agg(F.count_if("kept").alias(n_kept_column), F.count("*").alias("n_rows"))
    )
    dropped_or_duplicate_ids = counts_by_id.filter(
        (F.col(n_kept_column) == 0) | (F.col("n_rows") > 1)
    ).drop("n_rows")
    flagged = measure_and_join_lookup(
        docs.withColumn(join_key, doc_id), dropped_or_duplicate_ids, [join_key], "left"
    )
    duplicates_by_id = flagged.filter(F.col(n_kept_column) > 0).groupBy(join_key)
    deduplicated = duplicates_by_id.agg(
        F.max_by(F.struct("*"), text_or_empty(text_column)).alias("row")
    ).select("row.*")
    return (
        flagged.filter(F.col(n_kept_column).isNull())
        .union(deduplicated)
        .drop(join_key, n_kept_column)
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, identified by its smallest document id."""
    by_set = sketches.filter("n_shingles > 0 and id is not null").groupBy(
        SET_KEY_COLUMNS
    )
    return checkpoint(
        by_set.agg(F.min("id").alias("node"), F.first("buckets").alias("buckets"))
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of all multi-node buckets; ``company`` is the total size of those containing the node."""
    members = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    colliding_members = shuffle_join(
        members,
        checkpoint(members.groupBy("bucket").count().filter("count > 1")),
        "bucket",
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    return checkpoint(
        colliding_members.withColumn("company", total_bucket_size).drop("count")
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Return non-pivot members with their bucket's pivot: the likeliest original, by highest ``company``."""
    top_member = F.min(F.struct(-F.col("company"), "node", "n_shingles")).alias("best")
    pivots = (
        members.groupBy("bucket")
        .agg(top_member)
        .selectExpr("bucket", "best.node pivot", "best.n_shingles pivot_size")
    )
    members_with_pivot = shuffle_join(
        members.drop("company"), checkpoint(pivots), "bucket"
    )
    return checkpoint(members_with_pivot.filter(F.col("node") != F.col("pivot")))


def _compute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, settings: MinHash
) -> DataFrame:
    def compute_shingles(chunk: pa.Array) -> dict:
        shingles, sizes = shingle_sets(chunk, settings.shingle_words)
        return {"shingles": list_column(shingles.view(np.int64), sizes)}

    node_texts = measure_and_join_lookup(texts.toDF("node", "text"), nodes, ["node"])
    deduplicated = node_texts.groupBy("node").agg(F.max("text").alias("text"))
    return checkpoint(
        with_arrow_columns(
            deduplicated, compute_shingles, "shingles array<bigint>", F.col("text")
        ).drop("text")
    )


def _pivot_links(
    non_pivots: DataFrame, node_shingles: DataFrame, settings: MinHash
) -> DataFrame:
    """Return the distinct (member, pivot) pairs whose exact Jaccard similarity meets the threshold."""
    sizes = F.col("n_shingles"), F.col("pivot_size")
    candidates = non_pivots.filter(settings.links(F.least(*sizes), *sizes))
    pairs = candidates.drop("bucket").distinct()
    pivot_shingles = node_shingles.toDF("pivot", "pivot_shingles")
    pairs, pivot_shingles = salt_hot_keys(
        pairs, pivot_shingles, ["pivot"], PAIRS_PER_TASK, dealt_by=F.col("node")
    )
    with_shingles = shuffle_join(
        shuffle_join(pairs, node_shingles, "node"), pivot_shingles, ["pivot", "salt"]
    )
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("bigint")
    return with_shingles.filter(settings.links(overlap, *sizes)).select(
        "node", F.col("pivot").alias("other")
    )
