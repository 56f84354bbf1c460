"""Streams that track hourly demand and transporters' shifts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, to_date, when

from wardway import folders
from wardway.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_interval,
    timestamp_ntz_literal,
)
from wardway.operators import workforce
from wardway.operators.events import (
    REQUEST,
    STATUS,
    TIME,
    TRAVEL_STAGES,
    has_timed_status_sql,
)
from wardway.session import materialize
from wardway.sources import sinks
from wardway.sources.incremental import DistinctTable, KeyedTable
from wardway.sources.tables import Inputs
from wardway.streaming.feed import MicroBatchConfig, run_foreach_batch, read_events

_HOURLY_KEY_COLUMNS = ["region_name", "hour_start"]
_HOURLY_SCHEMA = (
    "region_name string, hour_start timestamp_ntz, pending_requests bigint,"
    " completed_requests bigint, transporters bigint"
)
_SHIFT_SCHEMA = "transporter_id bigint, shift_start timestamp_ntz, shift_end timestamp_ntz, requests bigint"


def stream_hourly_demand(
    spark: SparkSession,
    inputs: Inputs | str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Track new requests, completions and active transporters per hospital and hour.

    The distinct counts are exact. IDs already counted in an hour are stored in a table, so a busy
    hour is spread across tasks, and each micro-batch adds only its new IDs to the stored counts.
    """
    stream_dir = folders.join(
        sinks.resolve_output_dir(spark, output_dir), "hourly_demand"
    )
    id_by_measure = {
        "pending_requests": when(col(STATUS) == "Pending", col(REQUEST)),
        "completed_requests": when(col(STATUS) == "Completed", col(REQUEST)),
        "transporters": col("transporter_id"),
    }
    measure_ids = (
        read_events(spark, inputs, pace)
        .dropna(subset=["region_name", TIME])
        .withColumns(
            {
                "day": to_date(TIME),
                "hour_start": floor_time(TIME, HOUR),
                **id_by_measure,
            }
        )
        .unpivot(["day", *_HOURLY_KEY_COLUMNS], list(id_by_measure), "measure", "id")
        # Keep events with a null transporter so their hour still gets a row; nulls are not counted.
        .filter("id IS NOT NULL OR measure = 'transporters'")
    )
    seen_ids_table = DistinctTable(
        spark,
        folders.join(stream_dir, "seen"),
        measure_ids.schema,
        ["day", *_HOURLY_KEY_COLUMNS],
    )
    hourly_table = KeyedTable(
        spark,
        folders.join(stream_dir, "hours"),
        _HOURLY_SCHEMA,
        _HOURLY_KEY_COLUMNS,
        locate_by=_HOURLY_KEY_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_ids = seen_ids_table.add(batch_id, batch_df)
        increment_exprs = [
            f"bigint(measure = '{name}' AND id IS NOT NULL) AS {name}"
            for name in id_by_measure
        ]
        previous_counts = hourly_table.read(
            before=batch_id, among=new_ids.select(_HOURLY_KEY_COLUMNS)
        )
        grouped = previous_counts.union(
            new_ids.selectExpr(*_HOURLY_KEY_COLUMNS, *increment_exprs)
        ).groupBy(_HOURLY_KEY_COLUMNS)
        hourly_table.upsert(
            batch_id, grouped.agg(*[F.sum(name).alias(name) for name in id_by_measure])
        )

    run_foreach_batch(measure_ids, stream_dir, pace, process_batch)
    return hourly_table.read()


def stream_transporter_shifts(
    spark: SparkSession,
    inputs: Inputs | str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
    gap_minutes: int = 120,
) -> DataFrame:
    """Sessionize each transporter's events into shifts, splitting on gaps over ``gap_minutes``.

    A late event may extend a shift or merge two. Each micro-batch therefore recomputes a
    transporter's shifts on the days its events can affect, and leaves the others unchanged.
    """
    stream_dir = folders.join(
        sinks.resolve_output_dir(spark, output_dir), "transporter_shifts"
    )
    sinks.claim_output_dir(spark, stream_dir, {"gap_minutes": gap_minutes})
    travel_events = (
        read_events(spark, inputs, pace)
        .filter(
            f"{has_timed_status_sql(*TRAVEL_STAGES)} AND transporter_id IS NOT NULL"
        )
        .select(to_date(TIME).alias("day"), "transporter_id", TIME, REQUEST)
    )
    events_table = DistinctTable(
        spark, folders.join(stream_dir, "marks"), travel_events.schema, ["day", REQUEST]
    )
    shift_keys = ["shift_start", "transporter_id"]
    workday_keys = ["day", "transporter_id"]
    day_spans = {"day": ("date(shift_start)", "date(shift_end)")}
    shifts_table = KeyedTable(
        spark,
        folders.join(stream_dir, "shifts"),
        _SHIFT_SCHEMA,
        shift_keys,
        locate_by=shift_keys,
        spans=day_spans,
    )
    gap = seconds_interval(gap_minutes * MINUTE)

    def explode_shift_days(shifts: DataFrame) -> DataFrame:
        return shifts.select(
            "*", _explode_date_range(col("shift_start"), col("shift_end"))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = events_table.add(batch_id, batch_df)
        days_within_gap = _explode_date_range(col(TIME) - gap, col(TIME) + gap)
        affected_workdays = materialize(
            new_events.select(days_within_gap, "transporter_id").distinct()
        )
        first_day, last_day = affected_workdays.agg(F.min("day"), F.max("day")).first()
        if first_day is None:
            return
        overlaps_period = (col("shift_end") >= timestamp_ntz_literal(first_day)) & (
            col("shift_start") < timestamp_ntz_literal(last_day + timedelta(days=1))
        )
        candidates = explode_shift_days(
            shifts_table.versions_near(affected_workdays, batch_id).filter(
                overlaps_period
            )
        )
        candidates = materialize(
            candidates.join(affected_workdays, workday_keys, "left_semi").select(
                shift_keys
            )
        )
        affected_shifts = materialize(
            shifts_table.read(before=batch_id, among=candidates)
        )
        previous_events = events_table.matching(
            explode_shift_days(affected_shifts).select(workday_keys), before=batch_id
        )
        within_shift = col(TIME).between(col("shift_start"), col("shift_end"))
        shift_events = (
            previous_events.join(explode_shift_days(affected_shifts), workday_keys)
            .filter(within_shift)
            .select(new_events.columns)
        )
        shifts_table.replace(
            batch_id,
            affected_shifts,
            workforce.sessionize_shifts(new_events.union(shift_events), gap_minutes),
        )

    run_foreach_batch(travel_events, stream_dir, pace, process_batch)
    return shifts_table.read()


def _explode_date_range(first: Column, last: Column) -> Column:
    return explode(sequence(to_date(first), to_date(last))).alias("day")
