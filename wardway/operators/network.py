"""Graph analysis based on shortest-path distances, with positive ``minutes`` as edge weights.

These functions read ``edges`` more than once, so pass a materialized DataFrame.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    element_at,
    expr,
    greatest,
    lit,
    when,
)

from wardway.functions.numbers import TOLERANCE
from wardway.operators import paths
from wardway.operators.ordered import with_row_number
from wardway.operators.relational import salted_join
from wardway.session import materialize

ENDPOINT_COLUMNS = ["origin", "destination"]


def index_nodes(edges: DataFrame) -> DataFrame:
    """Assign each department in the graph (``dept``) a 1-based ascending index (``node``)."""
    return with_row_number(paths.distinct_nodes(edges).toDF("dept"), ["dept"], "node")


def reachable_pairs(
    edges: DataFrame, by: Sequence[str] = (), directed: bool = False
) -> DataFrame:
    """Return the reachable node pairs with their shortest-path distances.

    Materialize the result before an inner join, or Spark will estimate its size from the much
    smaller edge table.
    """
    return paths.all_pairs_shortest_paths(edges, by, directed).filter(
        col("minutes") < math.inf
    )


def shortest_routes(edges: DataFrame, directed: bool = False) -> DataFrame:
    """Return one shortest ``route`` and its ``minutes`` for each reachable pair of distinct nodes.

    Routes are reconstructed by path doubling. Starting from the first hop, each iteration appends
    the partial route from the last node reached, doubling the number of hops covered.
    """
    min_edges = materialize(paths.min_weight_edges(edges, directed))
    routes = materialize(
        _first_hops(min_edges, reachable_pairs(edges, directed=directed))
        .filter("origin != destination")
        .selectExpr(
            *ENDPOINT_COLUMNS, "minutes", "array(hop) AS onward", "hop AS reached"
        )
    )
    while not routes.filter("reached != destination").isEmpty():
        suffixes = routes.selectExpr(
            "origin AS reached", "destination", "onward AS tail"
        )
        extended = routes.join(suffixes, ["reached", "destination"], "left").selectExpr(
            *ENDPOINT_COLUMNS,
            "minutes",
            "concat(onward, coalesce(tail, array())) AS onward",
        )
        routes = materialize(extended.withColumn("reached", element_at("onward", -1)))
    return routes.selectExpr(
        *ENDPOINT_COLUMNS,
        "minutes",
        "size(onward) AS hops",
        "array_prepend(onward, origin) AS route",
    )


def shortest_detours(edges: DataFrame) -> DataFrame:
    """Return the shortest ``minutes`` between adjacent nodes with their direct edge removed.

    This avoids a separate search per edge (Malik, Mittal and Gupta, 1989). In the origin's
    shortest-path tree, each node belongs to the branch of its first hop. A detour must cross into
    the destination's branch from another one, and follows known shortest paths before and after
    the crossing edge.
    """
    min_edges = materialize(paths.min_weight_edges(edges))
    branches = materialize(_first_hops(min_edges, reachable_pairs(edges)))
    prefix = branches.selectExpr(
        "origin", "destination AS near", "hop AS near_hop", "minutes AS a"
    )
    suffix = branches.selectExpr("origin", "destination AS far", "hop", "minutes AS c")
    # Each cycle leaves the origin, crosses into a neighbour's branch and returns through it.
    cycles = (
        salted_join(
            prefix, min_edges.toDF("near", "far", "b"), "near", spread_by="origin"
        )
        .join(suffix.filter("origin < hop"), ["origin", "far"])
        .filter("IF(near = origin, far, near_hop) != hop")
        .groupBy("origin", col("hop").alias("destination"))
        .agg(expr("min(a + b + c) AS loop"))
    )
    cycle_detour = coalesce(col("loop") - col("minutes"), lit(math.inf))
    detour = when(expr("hop = destination"), greatest(cycle_detour, "minutes"))
    one_way = (
        branches.join(
            min_edges.filter("origin < destination"), ENDPOINT_COLUMNS, "left_semi"
        )
        .join(cycles, ENDPOINT_COLUMNS, "left")
        .select(*ENDPOINT_COLUMNS, detour.otherwise(col("minutes")).alias("minutes"))
    )
    return paths.with_reverse_edges(one_way)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``dept`` with its weakly and strongly connected components.

    A component's ID is its smallest member. ``component_size`` is the size of the weak component.
    """
    undirected_edges = paths.with_reverse_edges(edges).withColumn(
        "as_travelled", lit(False)
    )
    combined_edges = undirected_edges.unionByName(
        edges.withColumn("as_travelled", lit(True))
    )
    reachable = reachable_pairs(combined_edges, ("as_travelled",), directed=True)
    grouped_pairs = paths.with_reverse_edges(reachable, ["as_travelled"]).groupBy(
        *ENDPOINT_COLUMNS
    )
    return (
        grouped_pairs.agg(expr("count_if(as_travelled) = 2 AS mutual"))
        .groupBy(col("origin").alias("dept"))
        .agg(
            F.min("destination").alias("component"),
            count("*").alias("component_size"),
            expr("min(destination) FILTER (WHERE mutual) AS strong_component"),
        )
    )


def nearest_by_unit(
    edges: DataFrame, units: DataFrame, directed: bool = False
) -> DataFrame:
    """Find the nearest department per ``dept`` and reachable ``unit``; ties use the lowest ID."""
    unit_depts = units.selectExpr("dept AS destination", "unit").dropna().distinct()
    min_minutes = F.min("minutes").over(Window.partitionBy("origin", "unit"))
    return (
        materialize(reachable_pairs(edges, directed=directed))
        .join(unit_depts, "destination")
        .withColumn("closest", min_minutes)
        .filter(col("minutes") - col("closest") <= TOLERANCE)
        .groupBy(col("origin").alias("dept"), "unit")
        .agg(
            F.min("destination").alias("nearest_dept"),
            F.min("minutes").alias("minutes"),
        )
    )


def _first_hops(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Return ``minutes`` and the first ``hop`` per reachable pair. Self-pairs have a null hop."""
    suffix = materialize(distances.toDF("hop", "destination", "rest"))
    candidates = salted_join(
        suffix, edges.toDF("origin", "hop", "step"), "hop", spread_by="destination"
    )
    shortest = candidates.groupBy(*ENDPOINT_COLUMNS).agg(
        expr("min(step + rest) AS minutes"), expr("min_by(hop, step + rest) AS hop")
    )
    return shortest.selectExpr(
        *ENDPOINT_COLUMNS,
        "IF(origin = destination, 0, minutes) AS minutes",
        "IF(origin = destination, NULL, hop) AS hop",
    )
