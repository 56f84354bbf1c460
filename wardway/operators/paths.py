"""Weighted shortest paths over an edge table with ``origin``, ``destination`` and ``minutes``.

``all_pairs_shortest_paths`` computes the full distance matrix using blocked Floyd-Warshall
(Venkataraman, Sahni and Mukhopadhyaya, 2003). ``shortest_paths_from_sources`` uses frontier-based
Bellman-Ford, for a few sources on a graph too large for a full matrix. Both are exact for paths of
any length. Both read ``edges`` more than once, so pass a materialized DataFrame.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from wardway.functions.numbers import INFINITY
from wardway.operators import tiles
from wardway.operators.relational import aggregate, lookup_join
from wardway.session import materialize, pickle_module_by_value, task_count

pickle_module_by_value(tiles.__name__)

# Tile size in nodes per side. Tiles grow from 0.5 MB to 32 MB before the grid exceeds 16 by 16.
SMALLEST_TILE = 256
LARGEST_TILE = 2048
PREFERRED_BLOCKS = 16
STEPS_PER_PLAN = 4

_INVALID_WEIGHT_COUNT_SQL = "count_if(minutes IS NULL OR isnan(minutes) OR minutes < 0)"


def with_reverse_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each edge and its reverse."""
    return edges.selectExpr(
        *by,
        "stack(2, origin, destination, destination, origin) AS (origin, destination)",
        "minutes",
    )


def min_weight_edges(edges: DataFrame, directed: bool = False) -> DataFrame:
    """Return the minimum-weight edge per ordered node pair, excluding self-loops."""
    candidates = (edges if directed else with_reverse_edges(edges)).where(
        "origin != destination"
    )
    return aggregate(candidates, ["origin", "destination"], minutes="min(minutes)")


def distinct_nodes(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct edge endpoints in a ``node`` column."""
    return _explode_endpoints(edges).select(*by, "node").distinct()


def all_pairs_shortest_paths(
    edges: DataFrame,
    by: Sequence[str] = (),
    directed: bool = False,
    tile: int | None = None,
) -> DataFrame:
    """Compute shortest ``minutes`` per ordered node pair: 0 to itself, Infinity if unreachable.

    Each ``by`` group is a separate graph, and all graphs are solved in the same stages. Nodes are
    hashed into blocks of about ``tile`` nodes, so tiles are evenly sized regardless of degree skew.
    A task holds at most three tiles at a time. The iteration count is determined by the node count,
    so no convergence check is needed.
    """
    if edges.schema["origin"].dataType != edges.schema["destination"].dataType:
        raise TypeError("origin and destination must have the same type")
    graph_stats = aggregate(
        _explode_endpoints(edges),
        by,
        nodes="approx_count_distinct(node)",
        invalid=_INVALID_WEIGHT_COUNT_SQL,
    )
    summary = graph_stats.selectExpr("sum(nodes * nodes)", "max(nodes)", "sum(invalid)")
    num_cells, max_nodes, num_invalid = summary.first()
    _require_valid_weights(num_invalid)
    max_nodes = max_nodes or 1
    tile = tile or min(
        max(SMALLEST_TILE, math.ceil(max_nodes / PREFERRED_BLOCKS)), LARGEST_TILE
    )
    max_blocks = math.ceil(max_nodes / tile)

    if by and max_blocks > 1:
        block_counts = graph_stats.selectExpr(
            *by, f"int(ceil(nodes / {tile:d})) AS blocks"
        )
        edges = lookup_join(edges, block_counts, by)
    else:
        edges = edges.withColumn("blocks", lit(max_blocks))
    graph_keys = [*by, "blocks"]
    num_tasks = task_count(edges.sparkSession, num_cells, LARGEST_TILE**2)

    grid = _build_tile_grid(
        edges if directed else with_reverse_edges(edges, graph_keys), graph_keys
    )
    for pivot in range(max_blocks):
        if pivot and pivot % STEPS_PER_PLAN == 0:
            grid = materialize(grid)
        is_pivot_tile = f"i = {pivot} AND j = {pivot}"
        grid = _relax(
            grid, graph_keys, num_tasks, pivot, down=is_pivot_tile, across=is_pivot_tile
        )
        if max_blocks > 1:
            in_row = f"i = {pivot} AND j != i"
            in_column = f"j = {pivot} AND i != j"
            grid = _relax(
                grid, graph_keys, num_tasks, pivot, down=in_row, across=in_column
            )

    cells = grid.selectExpr(
        *by, "origins", "destinations", "posexplode(minutes) AS (at, minutes)"
    )
    return cells.selectExpr(
        *by,
        "origins[int(at DIV size(destinations))] AS origin",
        "destinations[at % size(destinations)] AS destination",
        "minutes",
    )


def shortest_paths_from_sources(
    edges: DataFrame, sources: DataFrame, directed: bool = False
) -> DataFrame:
    """Compute the shortest ``minutes`` from each ``origin`` in ``sources`` to all reachable nodes.

    Each iteration extends only the paths improved by the previous one. Candidate distances to a
    node are reduced to their minimum before the shuffle, so high-degree nodes do not become hot
    keys. The result is materialized and checked for convergence every ``STEPS_PER_PLAN`` hops.
    """
    _require_valid_weights(edges.selectExpr(_INVALID_WEIGHT_COUNT_SQL).first()[0])
    min_edges = materialize(
        min_weight_edges(edges, directed).toDF("here", "onward", "step")
    )
    distances = sources.distinct().selectExpr(
        "origin", "origin AS destination", "0D AS minutes", "true AS shortened"
    )
    while True:
        for _ in range(STEPS_PER_PLAN):
            extended = distances.join(
                min_edges, expr("destination = here AND shortened"), "left"
            )
            candidates = extended.selectExpr(
                "origin",
                "stack(2, destination, minutes, NULL, onward, NULL, minutes + step)"
                " AS (destination, so_far, offer)",
            )
            distances = aggregate(
                candidates.where("destination IS NOT NULL"),
                ["origin", "destination"],
                minutes="least(min(so_far), min(offer))",
                shortened=f"min(offer) < coalesce(min(so_far), {INFINITY})",
            )
        distances = materialize(distances)
        if distances.where("shortened").isEmpty():
            return distances.drop("shortened")


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("*", "explode(array(origin, destination)) AS node")


def _require_valid_weights(num_invalid: int | None) -> None:
    if num_invalid:
        raise ValueError(
            "shortest paths need edge weights that are present and not negative"
        )


def _build_tile_grid(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Group edges into sparse tiles, each with its sorted origin and destination nodes."""

    def block_id_sql(node_col: str) -> str:
        return f"int(pmod(xxhash64({node_col}), blocks))"

    node_blocks = distinct_nodes(edges, graph_keys).selectExpr(
        *graph_keys,
        "node",
        f"{block_id_sql('node')} AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tile_nodes = node_blocks.selectExpr(
        *graph_keys,
        "stack(2, own, other, node, NULL, other, own, NULL, node) AS (i, j, origin, destination)",
    )
    tile_edges = edges.selectExpr(
        *graph_keys,
        f"{block_id_sql('origin')} AS i",
        f"{block_id_sql('destination')} AS j",
        "struct(origin, destination, double(minutes) AS minutes) AS step",
    )
    grid = aggregate(
        tile_nodes.unionByName(tile_edges, allowMissingColumns=True),
        [*graph_keys, "i", "j"],
        origins="sort_array(collect_set(origin))",
        destinations="sort_array(collect_set(destination))",
        steps="collect_list(step)",
    )
    cell_index = (
        "(array_position(origins, step.origin) - 1) * size(destinations)"
        " + array_position(destinations, step.destination) - 1"
    )
    return grid.where("size(origins) > 0 AND size(destinations) > 0").selectExpr(
        "* EXCEPT (steps)",
        f"transform(steps, step -> {cell_index}) AS cells",
        "steps.minutes",
    )


def _relax(
    grid: DataFrame,
    graph_keys: Sequence[str],
    num_tasks: int,
    pivot: int,
    down: str,
    across: str,
) -> DataFrame:
    """Replicate tiles matching ``down`` to their column and ``across`` to their row, then relax."""
    to_rows = f"IF({down}, sequence(0, blocks - 1), array(i))"
    to_columns = f"IF({across}, sequence(0, blocks - 1), array(j))"
    targets = f"""array_union(
        transform({to_rows}, other -> struct(other AS to_i, j AS to_j)),
        transform({to_columns}, other -> struct(i AS to_i, other AS to_j))
    )"""
    target_keys = [*graph_keys, "to_i", "to_j"]
    schema = grid.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    return (
        grid.selectExpr("*", f"inline({targets})")
        .repartition(num_tasks, *target_keys)
        .groupBy(*target_keys)
        .applyInArrow(
            lambda group: tiles.relax(group, pivot).cast(arrow_schema), schema
        )
    )
