"""Connected components for distributed graphs and for in-memory subgraphs within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wardway.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its component's smallest node as ``root``. Root nodes are omitted.

    Each edge points from a ``node`` to a smaller ``parent``. Every iteration shortcuts the edge to
    a node's minimum parent to that parent's own minimum parent, and rewires the node's other edges
    to merge the trees (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). The edge count never increases. High-degree nodes only appear as keys in
    aggregations or in joins of two materialised tables, where Spark can handle the skew.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(
                F.min("parent").alias("root"), count("*").alias("parents")
            )
        )
        grandparents = min_parents.selectExpr("node AS parent", "root AS above")
        multi_parent_nodes = min_parents.filter("parents > 1").select("node")
        if multi_parent_nodes.union(
            edges.join(grandparents, "parent").select("node")
        ).isEmpty():
            return min_parents.drop("parents")
        joined = edges.join(min_parents, "node").join(grandparents, "parent", "left")
        next_edges = joined.selectExpr(
            "IF(parent = root, node, root) AS one", "coalesce(above, parent) AS other"
        )
        next_edges = next_edges.filter("one != other").selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS parent"
        )
        edges = materialize(next_edges.distinct())


def local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
