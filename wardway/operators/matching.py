"""Match available transporters to requests in the next time slot.

Transporters in the same department are interchangeable, as are requests from the same department.
The solver therefore only receives counts per department, so the problem size is bounded by the
number of departments even for a slot with millions of trips. Individual trips are paired afterwards
by joining on a global row number.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, pmod, struct

from wardway.functions.clock import DAY, MINUTE, floor_time, seconds_interval
from wardway.operators import assignment
from wardway.operators.ordered import with_row_number
from wardway.operators.relational import aggregate, repeat_rows
from wardway.session import materialize, pickle_module_by_value, task_count

pickle_module_by_value(assignment.__name__)

POOLS_PER_SHARD = 100_000


class Matching(NamedTuple):
    """Summary metrics for each slot with both offers and demands, and the matched pairs."""

    slots: DataFrame
    pairs: DataFrame


def match_transporters(
    trips: DataFrame, estimates: DataFrame, slot_minutes: int = 30
) -> Matching:
    """Compute a minimum-cost maximum matching for each time slot.

    Each trip produces an offer at ``end_dept`` in its completion slot and a demand at ``from_dept``
    in the slot before its acknowledgement. ``estimates`` must be materialized and hold the finite
    estimates, rounded to one decimal. Department pairs without an estimate cannot be matched.
    """
    slot_seconds = slot_minutes * MINUTE
    if slot_seconds <= 0 or DAY % slot_seconds:
        raise ValueError("slots must divide the day evenly")
    slot_cols = {
        "freed": floor_time("completed_at", slot_seconds),
        "needed": floor_time("acknowledged_at", slot_seconds)
        - seconds_interval(slot_seconds),
    }
    offers_and_demands = trips.withColumns(slot_cols).selectExpr(
        "stack(2, freed, true, end_dept, needed, false, from_dept) AS (slot_start, is_offer, dept)",
        "order_id",
        "transporter_id",
    )
    pool_keys = ["slot_start", "is_offer", "dept"]
    numbered = with_row_number(
        materialize(offers_and_demands), [*pool_keys, "order_id"], "position"
    )
    pools = materialize(
        aggregate(numbered, pool_keys, size="count(*)", first="min(position)")
    )
    flows = materialize(_solve(pools, estimates))
    return Matching(
        _summarise_slots(pools, flows), _build_matched_pairs(numbered, flows)
    )


def _solve(pools: DataFrame, estimates: DataFrame) -> DataFrame:
    """Hash-partition slots into shards and solve each using costs from its offer departments."""
    num_shards = task_count(pools.sparkSession, pools.count(), POOLS_PER_SHARD)
    sharded = pools.withColumn("shard", pmod(F.hash("slot_start"), lit(num_shards)))
    leg = struct("to_dept", F.round(col("estimate") * 10).cast("long").alias("tenths"))
    legs = estimates.groupBy(col("from_dept").alias("dept")).agg(
        collect_list(leg).alias("leg")
    )
    costs = (
        sharded.filter("is_offer")
        .selectExpr("shard AS cost_shard", "dept")
        .distinct()
        .join(legs, "dept")
        .selectExpr(
            "cost_shard", "dept AS dept", "leg.to_dept AS destinations", "leg.tenths"
        )
    )
    schema = ", ".join(f"{name} bigint" for name in assignment.FLOW_COLUMNS)
    return (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .cogroup(costs.repartitionById(num_shards, "cost_shard").groupBy("cost_shard"))
        .applyInArrow(assignment.solve_slots, schema)
    )


def _summarise_slots(pools: DataFrame, flows: DataFrame) -> DataFrame:
    pool_totals = aggregate(
        flows, ["pool"], matches="sum(matches)", tenths="sum(matches * tenths)"
    )
    return aggregate(
        pools.join(pool_totals, expr("first = pool"), "left"),
        ["slot_start"],
        offers="sum(size) FILTER (WHERE is_offer)",
        demands="sum(size) FILTER (WHERE NOT is_offer)",
        matches="zeroifnull(sum(matches))",
        total_minutes="zeroifnull(sum(tenths)) / 10",
    ).dropna()


def _build_matched_pairs(numbered: DataFrame, flows: DataFrame) -> DataFrame:
    offers = numbered.filter("is_offer").selectExpr(
        "position AS offer",
        "slot_start",
        "transporter_id",
        "order_id AS offer_order_id",
        "dept AS offer_dept",
    )
    demands = numbered.filter("NOT is_offer").selectExpr(
        "position AS demand", "order_id AS demand_order_id", "dept AS demand_dept"
    )
    positions = repeat_rows(flows, "matches", "nth").selectExpr(
        "first_offer + nth AS offer",
        "first_demand + nth AS demand",
        "tenths / 10 AS minutes",
    )
    # Force sort-merge joins: positions scales with the number of trips, but Spark would estimate
    # its size from the much smaller flows table.
    paired = positions.join(offers.hint("merge"), "offer").join(
        demands.hint("merge"), "demand"
    )
    return paired.select(*offers.columns[1:], *demands.columns[1:], "minutes")
