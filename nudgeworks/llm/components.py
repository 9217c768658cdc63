"""Connected components of a graph stored as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgeworks.llm.scratch import materialize


def local_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node to the smallest node in its component, given undirected edges. Runs within a single task."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's ``root``, given edges from a ``node`` to a smaller ``parent``.

    The root is the smallest node. Each iteration hooks a node's other parents to its minimum parent, then shortcuts
    every edge to its parent's minimum parent (Liu and Tarjan, 2019). The edge count never grows, and long paths halve.
    High-degree nodes appear only as aggregation keys, or in joins where adaptive query execution can split the skew.
    """
    edges = materialize(edges, "links")
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("choice")), "choices"
        )
        hooked_edges = edges.join(min_parents, "node").selectExpr(
            "IF(parent = choice, node, parent) AS node",
            "choice AS parent",
            "parent <> choice AS moved",
        )
        shortcut_edges = hooked_edges.join(
            min_parents.toDF("parent", "choice"), "parent", "left"
        ).selectExpr(
            "node",
            "coalesce(choice, parent) AS parent",
            "moved OR choice IS NOT NULL AS moved",
        )
        edges = materialize(
            shortcut_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved")),
            "links",
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("node", "parent AS root")
        edges = edges.drop("moved")
