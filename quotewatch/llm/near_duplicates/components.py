"""Connected components of a graph given as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewatch.llm.frames import shuffle_join
from quotewatch.session import checkpoint, checkpoint_measured


class ConnectedComponents:
    """Maps each node to the smallest node in its component, given edges with columns ``node`` and ``other``.

    Each iteration assigns every node its smallest neighbour as parent. The edge to the parent is then redirected
    to the grandparent, and every other edge to the parents of its endpoints (based on Liu and Tarjan, 2019). The
    edge count never grows, path lengths halve, and a high-degree node costs one partial ``min`` per task.
    """

    def __init__(self, edges: DataFrame):
        while True:
            endpoints = F.greatest("node", "other").alias("node"), F.least(
                "node", "other"
            ).alias("other")
            edges = checkpoint(
                edges.filter("node != other").select(*endpoints).distinct()
            )
            all_endpoints = edges.unionByName(
                edges.select(F.col("other").alias("node")), allowMissingColumns=True
            )
            nodes = all_endpoints.groupBy("node").agg(
                F.min("other").alias("parent"), F.count("*").alias("degree")
            )
            parents, metrics = checkpoint_measured(
                nodes.dropna(), busy=F.count_if(F.col("degree") > 1)
            )
            if not metrics["busy"]:
                self.links = edges
                return
            with_parents = shuffle_join(edges, parents.drop("degree"), "node")
            with_parents = shuffle_join(
                with_parents,
                parents.drop("degree").toDF("other", "other_parent"),
                "other",
                "left",
            )
            edges = with_parents.selectExpr(
                "if(other = parent, node, parent) node",
                "coalesce(other_parent, other) other",
            )

    def label(self, df: DataFrame, node_column: str, output_column: str) -> DataFrame:
        """Add the component id of ``node_column`` as ``output_column``. An isolated node is its own component."""
        labelled = shuffle_join(
            df, self.links.toDF(node_column, output_column), node_column, "left"
        )
        return labelled.withColumn(
            output_column, F.coalesce(output_column, node_column)
        )


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for a graph that fits in a single task."""
    roots = np.arange(n_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots
