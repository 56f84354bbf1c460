"""Test shortest paths and network analyses against brute-force reference implementations."""

import math
import random
from itertools import pairwise, product

import pytest

from tests.support import assert_same_rows, collect_rows, sql_rows
from wardway.operators import network, paths
from wardway.operators.relational import create_local_df
from wardway.plans import graphs

EDGE_SCHEMA = "origin bigint, destination bigint, minutes double"


def random_edges(seed, num_nodes=24, num_edges=40):
    """Generate the edge list of a random graph.

    Includes tied paths, parallel edges, self-loops, a disconnected component and an isolated node.
    """
    rng = random.Random(seed)
    base_edges = [
        (
            rng.randrange(num_nodes),
            rng.randrange(num_nodes),
            rng.choice([1.0, 2.0, rng.uniform(1, 9)]),
        )
        for _ in range(num_edges)
    ]
    return base_edges + [base_edges[0][:2] + (0.5,), (100, 101, 3.0), (200, 200, 4.0)]


def floyd_warshall(edges, directed=False):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    distances = {(a, b): 0.0 if a == b else math.inf for a, b in product(nodes, nodes)}
    for a, b, minutes in edges:
        for pair in [(a, b)] if directed else [(a, b), (b, a)]:
            distances[pair] = min(distances[pair], minutes)
    for via, a, b in product(nodes, nodes, nodes):
        distances[a, b] = min(distances[a, b], distances[a, via] + distances[via, b])
    return distances


def flatten_distances(distances):
    return [(*pair, minutes) for pair, minutes in distances.items()]


@pytest.mark.parametrize("directed, tile", [(False, None), (False, 5), (True, 9)])
def test_all_pairs_matches_brute_force_for_any_tiling(spark, directed, tile):
    edges = random_edges(1)
    actual_rows = collect_rows(
        paths.all_pairs_shortest_paths(
            create_local_df(spark, edges, EDGE_SCHEMA), directed=directed, tile=tile
        )
    )
    assert_same_rows(actual_rows, flatten_distances(floyd_warshall(edges, directed)))
    if not directed:
        assert set(actual_rows) == {(b, a, minutes) for a, b, minutes in actual_rows}


def test_all_pairs_handles_empty_blocks(spark):
    edges = [("a", "b", 1.0), ("b", "", 2.0), ("", "é", 0.0)]
    edges_df = create_local_df(
        spark, edges, "origin string, destination string, minutes double"
    )
    assert_same_rows(
        collect_rows(paths.all_pairs_shortest_paths(edges_df, tile=1)),
        flatten_distances(floyd_warshall(edges)),
    )


def test_all_pairs_solves_batched_graphs_of_different_sizes_independently(spark):
    edges_by_graph = {
        "big": random_edges(2),
        "small": random_edges(3, 4, 3),
        None: [(1, 2, 9.0)],
    }
    rows = [(name, *edge) for name, edges in edges_by_graph.items() for edge in edges]
    actual_df = paths.all_pairs_shortest_paths(
        create_local_df(spark, rows, f"graph string, {EDGE_SCHEMA}"), ["graph"], tile=10
    )
    expected_rows = [
        (name, *row)
        for name, edges in edges_by_graph.items()
        for row in flatten_distances(floyd_warshall(edges))
    ]
    assert_same_rows(collect_rows(actual_df), expected_rows)


@pytest.mark.parametrize("minutes", [-1.0, None, math.nan])
def test_rejects_invalid_edge_weights(spark, minutes):
    with pytest.raises(ValueError, match="edge weights"):
        paths.all_pairs_shortest_paths(
            create_local_df(spark, [(1, 2, minutes)], EDGE_SCHEMA)
        )


def test_rejects_mismatched_endpoint_types(spark):
    edges_df = create_local_df(
        spark, [(1, 2, 3.0)], "origin int, destination bigint, minutes double"
    )
    with pytest.raises(TypeError):
        paths.all_pairs_shortest_paths(edges_df, directed=True)


@pytest.mark.parametrize("directed", [False, True])
def test_paths_from_sources_match_brute_force(spark, directed):
    edges = random_edges(4)
    sources = [(3,), (3,), (7,), (100,)]
    actual_df = paths.shortest_paths_from_sources(
        create_local_df(spark, edges, EDGE_SCHEMA),
        create_local_df(spark, sources, "origin bigint"),
        directed,
    )
    expected_rows = [
        row
        for row in flatten_distances(floyd_warshall(edges, directed))
        if row[:1] in sources
    ]
    assert_same_rows(
        collect_rows(actual_df), [row for row in expected_rows if row[2] < math.inf]
    )


def assert_valid_routes(routes, edges, directed=False):
    min_weights = {}
    for a, b, minutes in sorted(edges, key=lambda edge: -edge[2]):
        min_weights |= (
            {(a, b): minutes} if directed else {(a, b): minutes, (b, a): minutes}
        )
    for origin, destination, minutes, hops, route in routes:
        assert (route[0], route[-1], len(set(route))) == (origin, destination, hops + 1)
        assert sum(min_weights[hop] for hop in pairwise(route)) == pytest.approx(
            minutes
        )


@pytest.mark.parametrize("directed", [False, True])
def test_routes_are_shortest_regardless_of_hop_count(spark, directed):
    edges = random_edges(5) + [(n, n + 1, 1.0) for n in range(300, 320)]
    routes = collect_rows(
        network.shortest_routes(create_local_df(spark, edges, EDGE_SCHEMA), directed)
    )
    assert_valid_routes(routes, edges, directed)
    reachable_pairs = [
        row
        for row in flatten_distances(floyd_warshall(edges, directed))
        if 0 < row[2] < math.inf
    ]
    assert_same_rows([row[:3] for row in routes], reachable_pairs)


def test_routes_match_path_based_estimates(spark, rough, duck):
    estimates = sql_rows(duck, "pair_estimates")
    routes = collect_rows(graphs.shortest_path_routes(spark, rough))
    assert_valid_routes(
        routes, [(*row[:2], row.avg_time) for row in estimates if row.avg_time]
    )
    path_estimates = [
        (*row[:2], row.shortest_path_dept) for row in estimates if row.method == "path"
    ]
    assert_same_rows([row[:3] for row in routes], path_estimates)


@pytest.mark.parametrize("seed", [6, 7])
def test_detours_match_brute_force_with_edge_removed(spark, seed):
    edges = random_edges(seed, 14, 30)
    self_loops = [(node, node, 1.0) for edge in edges for node in edge[:2]]
    expected_detours = {}
    for a, b, _ in edges:
        if a != b:
            remaining_edges = [edge for edge in edges if {a, b} != set(edge[:2])]
            expected_detours[a, b] = expected_detours[b, a] = floyd_warshall(
                remaining_edges + self_loops
            )[a, b]
    assert_same_rows(
        collect_rows(
            network.shortest_detours(create_local_df(spark, edges, EDGE_SCHEMA))
        ),
        flatten_distances(expected_detours),
    )


def test_distinguishes_weakly_and_strongly_connected_components(spark):
    edges = [(1, 2, 1.0), (2, 3, 1.0), (3, 2, 1.0), (5, 4, 1.0), (6, 6, 1.0)]
    assert sorted(
        collect_rows(
            network.connected_components(create_local_df(spark, edges, EDGE_SCHEMA))
        )
    ) == [
        (1, 1, 3, 1),
        (2, 1, 3, 2),
        (3, 1, 3, 2),
        (4, 4, 2, 4),
        (5, 4, 2, 5),
        (6, 6, 1, 6),
    ]
