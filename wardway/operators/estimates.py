"""Travel time estimates per department pair: the historical mean, with a shortest-path fallback."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, when

from wardway.functions.numbers import INFINITY, TOLERANCE, round_half_even
from wardway.operators import paths
from wardway.operators.lookups import rule_department_sql
from wardway.operators.pairs import PAIR_KEYS, is_supported_sql
from wardway.operators.relational import join_both_ends, lookup_join
from wardway.settings import Settings


def supported_edges(
    totals: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Build the department graph, with one edge per supported pair weighted by mean duration."""
    return totals.filter(is_supported_sql(settings)).selectExpr(
        *by, "from_dept AS origin", "to_dept AS destination", "avg_time AS minutes"
    )


def estimate_pairs(
    totals: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate travel time for all ordered pairs of departments that appear in a supported pair.

    ``method`` records the source of ``estimate``, in order of precedence: 'history' for a supported
    pair (even if a path is shorter), 'same_dept' for the configured constant, 'path', then
    'unreachable' (Infinity). ``totals`` is a materialized ``pair_totals`` table. Each ``by`` group
    is a separate graph.
    """
    distances = paths.all_pairs_shortest_paths(
        supported_edges(totals, settings, by), by, settings.directed
    )
    pairs = distances.toDF(*by, *PAIR_KEYS, "shortest_path_dept").join(
        totals, [*by, *PAIR_KEYS], "left"
    )
    method_sql = f"""CASE
        WHEN {is_supported_sql(settings)} THEN 'history'
        WHEN from_dept = to_dept THEN 'same_dept'
        WHEN shortest_path_dept < {INFINITY} THEN 'path'
        ELSE 'unreachable'
    END"""
    fallback_sql = (
        f"IF(from_dept = to_dept, {settings.same_dept_minutes}D, shortest_path_dept)"
    )
    return pairs.selectExpr(
        *by,
        *PAIR_KEYS,
        "coalesce(trips, 0) AS trips",
        f"IF({is_supported_sql(settings)}, avg_time, NULL) AS avg_time",
        "shortest_path_dept",
        f"{method_sql} AS method",
    ).withColumn("estimate", round_half_even(f"coalesce(avg_time, {fallback_sql})"))


def finite_estimates(estimates: DataFrame) -> DataFrame:
    """Return a lookup table of the pairs with a finite ``estimate``."""
    return estimates.filter(f"estimate < {INFINITY}").select(*PAIR_KEYS, "estimate")


def label_estimates(
    estimates: DataFrame, units: DataFrame, rules: DataFrame, settings: Settings
) -> DataFrame:
    """Build the published id-based table of estimates with names, units and the end department.

    A pair appears once for each combination of matching lookup rows. Despite its legacy name,
    ``avg_ip_to_complete`` measures the time from acknowledgement to completion.
    """
    durations = estimates.selectExpr(*PAIR_KEYS, "estimate AS avg_ip_to_complete")
    with_units = join_both_ends(durations, units, "{end}_dept", "dept")
    with_rules = lookup_join(with_units, rules, ["from_unit", "to_unit"])
    return with_rules.withColumn(
        "end_dept", expr(rule_department_sql("final_dest", settings))
    )


def path_error(
    estimates: DataFrame, low: float = TOLERANCE, high: float = 1.0
) -> DataFrame:
    """Return one row with the MAPE of shortest paths against the means of supported pairs.

    Only errors strictly between ``low`` and ``high`` are scored. The defaults exclude pairs whose
    direct edge is the shortest path, and self-pairs, whose path length is 0.
    """
    error = expr("abs(shortest_path_dept - avg_time) / avg_time")
    scored_error = when((error > low) & (error < high), error)
    return estimates.agg(
        count("avg_time").alias("supported_pairs"),
        count(scored_error).alias("scored_pairs"),
        avg(scored_error).alias("mape"),
    )
