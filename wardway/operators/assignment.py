"""Minimum-cost assignment of available transporters to waiting requests. Runs in Spark tasks."""

import numpy as np
import pyarrow as pa

FLOW_COLUMNS = ("pool", "first_offer", "first_demand", "matches", "tenths")


def solve_slots(pools: pa.Table, costs: pa.Table) -> pa.Table:
    """Solve the assignment problem for each time slot in a shard.

    ``pools`` holds the ``size`` and ``first`` queue position of the offers and demands per slot and
    department. ``costs`` holds travel times, in ``tenths`` of a minute, from each ``dept`` to its
    ``destinations``. Each output row matches a contiguous range of positions in one offer ``pool``
    to a contiguous range of demands.
    """
    pools = pools.sort_by("first")
    slot, is_offer, size, first = (
        pools[name].to_numpy() for name in ("slot_start", "is_offer", "size", "first")
    )
    depts, dept_index = np.unique(pools["dept"].to_numpy(), return_inverse=True)
    cost_matrix = np.full((len(depts), len(depts)), np.inf)
    for origin, targets, tenths in zip(
        costs["dept"], costs["destinations"], costs["tenths"]
    ):
        _, cols, target_idx = np.intersect1d(
            depts, targets.values, True, return_indices=True
        )
        cost_matrix[depts.searchsorted(origin.as_py()), cols] = (
            tenths.values.to_numpy()[target_idx]
        )

    flows, next_pos = [], first.tolist()
    for slot_pools in np.split(
        np.arange(len(slot)), np.flatnonzero(slot[1:] != slot[:-1]) + 1
    ):
        offers = slot_pools[is_offer[slot_pools]]
        demands = slot_pools[~is_offer[slot_pools]]
        cost = cost_matrix[dept_index[offers, None], dept_index[demands]]
        slot_flows = min_cost_flow(cost, size[offers].tolist(), size[demands].tolist())
        for row, col, count in slot_flows:
            offer, demand = offers[row], demands[col]
            flows.append(
                (first[offer], next_pos[offer], next_pos[demand], count, cost[row, col])
            )
            next_pos[offer] += count
            next_pos[demand] += count
    cols = np.array(flows, dtype=np.int64).reshape(-1, len(FLOW_COLUMNS)).T
    return pa.table(dict(zip(FLOW_COLUMNS, cols)))


def min_cost_flow(
    cost: np.ndarray, supply: list[int], demand: list[int]
) -> list[tuple[int, int, int]]:
    """Compute the minimum-cost maximum flow from supply rows to demand columns.

    Uses successive shortest paths with column prices (Jonker and Volgenant, 1987), augmenting by
    whole pools at a time. An infinite cost forbids a pair. Returns (row, column, units) triples.
    """
    if sum(supply) > sum(demand):
        transposed = min_cost_flow(cost.T, demand, supply)
        return [(row, col, units) for col, row, units in transposed]
    # A dummy column absorbs unmatched supply, at a higher cost than any chain of reassignments.
    unmatched_cost = (cost.max(initial=0, where=np.isfinite(cost)) + 1) * (
        len(supply) + 1
    )
    cost = np.column_stack([cost, np.full(len(supply), unmatched_cost)])
    capacity = [*demand, sum(supply)]
    price = np.zeros(len(capacity))
    flows: list[dict[int, int]] = [{} for _ in capacity]

    for source, remaining in enumerate(supply):
        while remaining:
            path = _find_augmenting_path(cost, price, flows, capacity, source)
            target = path[0][1]
            units = min(
                remaining,
                capacity[target],
                *(flows[col][row] for row, _, col in path[:-1]),
            )
            for row, new_col, old_col in path:
                flows[new_col][row] = flows[new_col].get(row, 0) + units
                if old_col is not None:
                    flows[old_col][row] -= units
                    if not flows[old_col][row]:
                        del flows[old_col][row]
            remaining -= units
            capacity[target] -= units
    return [
        (row, col, units)
        for col, inflows in enumerate(flows[:-1])
        for row, units in inflows.items()
    ]


def _find_augmenting_path(
    cost: np.ndarray,
    price: np.ndarray,
    flows: list[dict[int, int]],
    capacity: list[int],
    source: int,
) -> list[tuple[int, int, int | None]]:
    """Find the shortest augmenting path as (row, new column, old column) and update ``price``."""
    distance = cost[source] + price
    unvisited_price = price.copy()
    prev_row = np.full(len(price), source)
    prev_col: dict[int, int | None] = {source: None}
    visited = {}
    while not capacity[col := int(distance.argmin())]:
        visited[col] = distance[col]
        distance[col] = unvisited_price[col] = np.inf
        for row in flows[col]:
            if row not in prev_col:
                prev_col[row] = col
                new_dist = (
                    cost[row]
                    + unvisited_price
                    + (visited[col] - cost[row, col] - price[col])
                )
                prev_row[new_dist < distance] = row
                np.minimum(distance, new_dist, out=distance)
    for visited_col, visited_dist in visited.items():
        price[visited_col] += distance[col] - visited_dist

    path = []
    while col is not None:
        row = int(prev_row[col])
        path.append((row, col, prev_col[row]))
        col = prev_col[row]
    return path
