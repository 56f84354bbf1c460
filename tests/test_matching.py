"""Tests for matching transporters to requests, checked against a brute-force reference."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import at
from tests.support import assert_same_rows, collect_rows, sql_rows
from wardway.operators.assignment import min_cost_flow
from wardway.operators.matching import match_transporters
from wardway.operators.relational import create_local_df
from wardway.plans.staffing import transporter_matching


def brute_force_matching(cost_fn, offers, demands):
    """Return the size and cost of a minimum-cost maximum matching, found by exhaustive search."""

    @cache
    def solve(offer_idx, unmatched):
        if offer_idx == len(offers):
            return 0, 0.0
        candidates = [solve(offer_idx + 1, unmatched)]
        for i, demand in enumerate(unmatched):
            if cost_fn(offers[offer_idx], demand) < math.inf:
                neg_matches, minutes = solve(
                    offer_idx + 1, unmatched[:i] + unmatched[i + 1 :]
                )
                candidates.append(
                    (neg_matches - 1, minutes + cost_fn(offers[offer_idx], demand))
                )
        return min(candidates)

    neg_matches, minutes = solve(0, tuple(sorted(demands)))
    return -neg_matches, minutes


@st.composite
def problems(draw):
    capacities = st.lists(st.integers(1, 3), max_size=5)
    supply = draw(capacities)
    demand = draw(capacities)
    costs = st.one_of(st.integers(0, 30), st.just(math.inf))
    cells = [draw(costs) for _ in range(len(supply) * len(demand))]
    return (
        np.array(cells, dtype=float).reshape(len(supply), len(demand)),
        supply,
        demand,
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(problems())
def test_min_cost_flow_finds_maximum_flow_at_minimum_cost(problem):
    cost, supply, demand = problem
    offers, demands = (
        list(np.repeat(range(len(sizes)), sizes)) for sizes in (supply, demand)
    )
    pairs = [
        (row, column) for row, column, n in min_cost_flow(*problem) for _ in range(n)
    ]
    assert Counter(row for row, _ in pairs) <= Counter(offers)
    assert Counter(column for _, column in pairs) <= Counter(demands)
    actual = len(pairs), sum(cost[pair] for pair in pairs)
    assert actual == brute_force_matching(
        lambda row, column: cost[row, column], offers, demands
    )


def test_slot_totals_match_brute_force_and_written_pairs(spark, rough, duck, tmp_path):
    def floor_to_slot(timestamp):
        return timestamp.replace(
            minute=timestamp.minute // 30 * 30, second=0, microsecond=0
        )

    estimates = {row[:2]: row.estimate for row in sql_rows(duck, "pair_estimates")}
    offers = defaultdict(dict)
    demands = defaultdict(dict)
    for row in sql_rows(duck, "trips_with_end_department"):
        offers[floor_to_slot(row.completed_at)][row.order_id] = row.end_dept
        demands[floor_to_slot(row.acknowledged_at) - timedelta(minutes=30)][
            row.order_id
        ] = row.from_dept

    def get_cost(origin, destination):
        return estimates.get((origin, destination), math.inf)

    expected = []
    for start in offers.keys() & demands:
        origins = list(offers[start].values())
        destinations = list(demands[start].values())
        expected.append(
            (
                start,
                len(origins),
                len(destinations),
                *brute_force_matching(get_cost, origins, destinations),
            )
        )
    assert_same_rows(
        collect_rows(transporter_matching(spark, rough, output_dir=tmp_path)), expected
    )

    matched_pairs = spark.read.parquet(f"{tmp_path}/matched_pairs").collect()
    for pair in matched_pairs:
        origin = offers[pair.slot_start].pop(pair.offer_order_id)
        assert pair.minutes == get_cost(
            origin, demands[pair.slot_start].pop(pair.demand_order_id)
        )
    assert len(matched_pairs) == sum(row[3] for row in expected)
    assert sum(pair.minutes for pair in matched_pairs) == pytest.approx(
        sum(row[4] for row in expected)
    )


def test_large_slot_is_solved_on_aggregated_counts_without_duplicate_matches(spark):
    trips_df = spark.range(60_000).selectExpr(
        "id AS order_id",
        "id AS transporter_id",
        "TIMESTAMP_NTZ '2017-09-05 10:40' AS acknowledged_at",
        "TIMESTAMP_NTZ '2017-09-05 10:10' AS completed_at",
        "id % 2 AS end_dept",
        "id % 3 AS from_dept",
    )
    costs = [(0, 0, 1.0), (0, 1, 2.5), (1, 0, 4.0)]
    estimates_df = create_local_df(
        spark, costs, "from_dept bigint, to_dept bigint, estimate double"
    )
    slots_df, pairs_df = match_transporters(trips_df, estimates_df)
    expected_minutes = 10_000 * 1.0 + 20_000 * 2.5 + 10_000 * 4.0
    assert collect_rows(slots_df) == [
        (at("10:00"), 60_000, 60_000, 40_000, expected_minutes)
    ]
    distinct_counts_df = pairs_df.selectExpr(
        "count(DISTINCT offer_order_id)", "count(DISTINCT demand_order_id)"
    )
    assert collect_rows(distinct_counts_df) == [(40_000, 40_000)]
