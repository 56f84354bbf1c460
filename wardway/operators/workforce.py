"""Transporter workload, shift, repositioning and department flow metrics."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, lead, to_date, when

from wardway.functions.clock import (
    MINUTE,
    exact_seconds,
    floor_time,
    seconds_interval,
    whole_seconds,
)
from wardway.operators.events import REQUEST, TIME
from wardway.operators.ordered import with_preceding_aggregate, with_lead_lag
from wardway.operators.pairs import PAIR_KEYS
from wardway.session import materialize

_WORK_DAY_KEYS = ["transporter_id", "work_day"]
_SORT_COLUMNS = ["acknowledged_at", "order_id"]


def flow_balance(route_counts_df: DataFrame) -> DataFrame:
    """Aggregate pickups and releases by department and hour.

    ``route_counts_df`` holds ``trips`` counts by ``from_dept``, ``end_dept`` and ``hour_assigned``.
    """
    unpivoted_df = route_counts_df.selectExpr(
        "stack(2, from_dept, trips, 0L, end_dept, 0L, trips) AS (dept, pickups, releases)",
        "hour_assigned",
    )
    totals_df = unpivoted_df.groupBy("dept", "hour_assigned").agg(
        F.sum("pickups").alias("pickups"), F.sum("releases").alias("releases")
    )
    return totals_df.withColumn("surplus", col("releases") - col("pickups"))


def repositioning(trips: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return the time gap and estimated travel time from each trip to the transporter's next one.

    Each transporter's last trip of the day is excluded. ``trips`` must have an ``end_dept`` column.
    """

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        columns = ("order_id", "from_dept", "acknowledged_at")
        return {f"next_{name}": lead(name).over(window) for name in columns}

    work_trips_df = _materialize_work_trips(trips, "from_dept", "end_dept")
    with_next_df = with_lead_lag(
        work_trips_df, _WORK_DAY_KEYS, _SORT_COLUMNS, 1, build_lead_columns
    )
    travel_times_df = materialize(estimates.select(*PAIR_KEYS, "estimate"))
    return (
        with_next_df.dropna(subset="next_order_id")
        .join(
            travel_times_df.toDF("end_dept", "next_from_dept", "estimate"),
            ["end_dept", "next_from_dept"],
            "left",
        )
        .select(
            "order_id",
            "transporter_id",
            "end_dept",
            "next_order_id",
            "next_from_dept",
            whole_seconds("completed_at", "next_acknowledged_at").alias("gap_seconds"),
            "estimate",
        )
    )


def daily_workload(trips: DataFrame) -> DataFrame:
    """Compute daily trips, busy minutes and utilisation per transporter, counting overlaps once."""
    with_prior_end_df = with_preceding_aggregate(
        _materialize_work_trips(trips),
        _WORK_DAY_KEYS,
        _SORT_COLUMNS,
        F.max,
        "completed_at",
        "until",
    )
    # Count only the time after all earlier trips have ended, to avoid double-counting overlaps.
    busy_seconds = exact_seconds(
        "greatest(acknowledged_at, until)", "greatest(completed_at, until)"
    )
    span_seconds = exact_seconds("min(acknowledged_at)", "max(completed_at)")
    daily_df = with_prior_end_df.groupBy(_WORK_DAY_KEYS).agg(
        count("*").alias("trips"),
        (F.sum(busy_seconds).cast("double") / MINUTE).alias("busy_minutes"),
        (span_seconds.cast("double") / MINUTE).alias("span_minutes"),
    )
    return daily_df.withColumn("utilisation", col("busy_minutes") / col("span_minutes"))


def sessionize_shifts(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize each transporter's timestamped events into shifts at gaps over ``gap_minutes``.

    Events are pre-aggregated into time buckets of that length, which cannot contain such a gap.
    Each transporter's window partition therefore scales with the time range, not the event count.
    """
    gap_seconds = gap_minutes * MINUTE
    bucket_keys = ["transporter_id", "stretch"]
    request_buckets_df = materialize(
        events.groupBy(
            "transporter_id", floor_time(TIME, gap_seconds).alias("stretch"), REQUEST
        ).agg(F.min(TIME).alias("first"), F.max(TIME).alias("last"))
    )
    window = Window.partitionBy("transporter_id").orderBy("stretch")
    idle_time = col("first") - lag("last").over(window)
    shift_starts_df = (
        request_buckets_df.groupBy(bucket_keys)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn(
            "opening",
            when(
                idle_time.isNull() | (idle_time > seconds_interval(gap_seconds)),
                col("first"),
            ),
        )
        .select(*bucket_keys, F.max("opening").over(window).alias("shift_start"))
    )
    return (
        request_buckets_df.join(materialize(shift_starts_df), bucket_keys)
        .groupBy("transporter_id", "shift_start")
        .agg(
            F.max("last").alias("shift_end"), count_distinct(REQUEST).alias("requests")
        )
    )


def _materialize_work_trips(trips: DataFrame, *extra_cols: str) -> DataFrame:
    work_trips_df = trips.dropna(subset="transporter_id").withColumn(
        "work_day", to_date("acknowledged_at")
    )
    return materialize(
        work_trips_df.select(
            *_WORK_DAY_KEYS, *_SORT_COLUMNS, "completed_at", *extra_cols
        )
    )
