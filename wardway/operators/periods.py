"""Compute pair totals for overlapping periods with a single shuffle of the log."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, expr, isnull, when

from wardway.functions.clock import timestamp_ntz_literal
from wardway.operators.events import REQUEST, select_period
from wardway.operators.pairs import merge_totals, pair_totals
from wardway.operators.relational import prefilter_by_ids
from wardway.operators.trips import assess_requests, trips_by_id
from wardway.session import materialize
from wardway.settings import Settings


def totals_by_period(
    log: DataFrame,
    departments: DataFrame,
    settings: Settings,
    periods: Sequence[tuple[date, date]],
) -> DataFrame:
    """Compute ``pair_totals`` of ID-based trips per (start, end) period, as ``period`` 0, 1, ...

    The period boundaries split the timeline into segments. Nearly all requests fall within a single
    segment, so they are assembled once and counted in every period that covers it. Requests that
    span segments can yield a different trip in each period, so only those are rebuilt per period.
    """
    bounds = sorted({day for period in periods for day in period})
    segment = (
        sum(
            (col("transport_date") >= timestamp_ntz_literal(day)).cast("int")
            for day in bounds
        )
        - 1
    )
    events = select_period(log, replace(settings, start=bounds[0], end=bounds[-1]))
    events = events.withColumn("segment", segment)
    covering_periods = [
        when(
            col("segment").between(bounds.index(start), bounds.index(end) - 1),
            period_index,
        )
        for period_index, (start, end) in enumerate(periods)
    ]
    period = explode(array_compact(array(*covering_periods)))

    segment_aggs = [
        expr("min(segment) AS segment"),
        expr("min(segment) < max(segment) AS straddles"),
    ]
    requests = assess_requests(events, departments, settings, also=segment_aggs)
    candidates = requests.filter("straddles OR outcome = 'trip'").withColumn(
        REQUEST, expr("IF(straddles, order_id, NULL)")
    )
    partials = materialize(pair_totals(candidates, ["segment", REQUEST]))

    totals = (
        partials.filter(isnull(REQUEST))
        .withColumn("period", period)
        .drop("segment", REQUEST)
    )
    spanning_ids = partials.select(REQUEST).dropna()
    if not spanning_ids.isEmpty():
        spanning_ids = materialize(spanning_ids)
        period_events = prefilter_by_ids(events, spanning_ids).withColumn(
            "period", period
        )
        period_trips = trips_by_id(period_events, departments, settings, ["period"])
        period_trips = period_trips.join(
            spanning_ids.toDF("order_id"), "order_id", "left_semi"
        )
        totals = totals.unionByName(pair_totals(period_trips, ["period"]))
    return merge_totals(totals, ["period"])
