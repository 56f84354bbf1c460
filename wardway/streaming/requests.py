"""Streams that track request status, completion forecasts and overdue alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from wardway import folders
from wardway.functions.clock import MINUTE, seconds_interval, timestamp_ntz_literal
from wardway.functions.ranking import newest_first
from wardway.operators.estimates import finite_estimates
from wardway.operators.events import (
    REQUEST,
    STAGES,
    STATUS,
    TIME,
    in_region,
    has_timed_status_sql,
    with_departments,
)
from wardway.operators.ordered import with_preceding_aggregate
from wardway.operators.pairs import PAIR_KEYS
from wardway.operators.relational import create_local_df
from wardway.plans.loading import Loader
from wardway.session import materialize
from wardway.settings import BY_ID, Settings
from wardway.sources import sinks
from wardway.sources.incremental import DistinctTable, KeyedTable
from wardway.sources.tables import Inputs
from wardway.streaming.feed import MicroBatchConfig, run_foreach_batch, read_events

_ALERT_SCHEMA = (
    "order_id bigint, acknowledged_at timestamp_ntz, completed_at timestamp_ntz"
)
_CLOCK_SCHEMA = "name string, latest timestamp_ntz"


def stream_request_status(
    spark: SparkSession,
    inputs: Inputs | str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain a table with the latest status and transporter for each request.

    Ties on event time are broken by the later stage, then the smallest transporter ID.
    """
    stream_dir = folders.join(
        sinks.resolve_output_dir(spark, output_dir), "request_status"
    )
    later_stage_first = -array_position(lit(list(STAGES)), col(STATUS))
    requests = (
        read_events(spark, inputs, pace)
        .filter(has_timed_status_sql(*STAGES))
        .withColumn("stage", later_stage_first)
        .groupBy(col(REQUEST).alias("order_id"))
        .agg(
            F.min(newest_first(TIME, ["stage", STATUS, "transporter_id"])).alias(
                "last"
            ),
            F.min(TIME).alias("first_event_at"),
        )
        .selectExpr(
            "order_id",
            f"last.details.{STATUS} AS last_status",
            "last.at AS last_event_at",
            "last.details.transporter_id",
            "first_event_at",
        )
    )
    status_table = KeyedTable(
        spark, folders.join(stream_dir, "board"), requests.schema, ["order_id"]
    )
    run_foreach_batch(
        requests,
        stream_dir,
        pace,
        lambda batch_df, batch_id: status_table.upsert(batch_id, materialize(batch_df)),
    )
    return status_table.read()


def stream_completion_forecast(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Forecast each request's completion time from the pair estimates when it is acknowledged.

    The estimates are computed on the first run and are not refreshed afterwards.
    """
    stream_dir = folders.join(
        sinks.resolve_output_dir(spark, output_dir), "completion_forecast"
    )
    sinks.claim_output_dir(
        spark, stream_dir, settings.trip_rules() | settings.estimate_rules()
    )
    loader = Loader(spark, inputs, settings)
    if not folders.is_write_complete(spark, folders.join(stream_dir, "estimates")):
        sinks.write_table(
            finite_estimates(loader.estimates(loader.trips())), stream_dir, "estimates"
        )
    estimates = spark.read.parquet(folders.join(stream_dir, "estimates"))

    events = read_events(spark, inputs, pace).filter(in_region(settings))
    expected_at = col(TIME) + seconds_interval(
        F.round(col("estimate") * MINUTE).cast("long")
    )
    forecasts = (
        with_departments(
            events.filter(has_timed_status_sql("Acknowledged")),
            loader.department_by_id(),
        )
        .join(estimates, PAIR_KEYS, "left")
        .select(
            col(REQUEST).alias("order_id"),
            col(TIME).alias("acknowledged_at"),
            *PAIR_KEYS,
            "estimate",
            expected_at.alias("expected_at"),
        )
    )
    forecasts_table = DistinctTable(
        spark, folders.join(stream_dir, "forecasts"), forecasts.schema, ["order_id"]
    )
    run_foreach_batch(
        forecasts,
        stream_dir,
        pace,
        lambda batch_df, batch_id: forecasts_table.add(batch_id, batch_df),
    )
    return forecasts_table.read()


def stream_overdue_requests(
    spark: SparkSession,
    inputs: Inputs | str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
    allowed_minutes: int = 60,
) -> DataFrame:
    """Maintain an alert for each acknowledgement with no completion within ``allowed_minutes``.

    The latest event time seen (the high-water mark) serves as the current time. Each micro-batch
    re-evaluates requests that have new events or that timed out as the high-water mark advanced,
    and raises or clears their alerts.
    """
    stream_dir = folders.join(
        sinks.resolve_output_dir(spark, output_dir), "overdue_requests"
    )
    sinks.claim_output_dir(spark, stream_dir, {"allowed_minutes": allowed_minutes})
    timeout = timedelta(minutes=allowed_minutes)
    events = read_events(spark, inputs, pace).selectExpr(
        f"{REQUEST} AS order_id", f"date({TIME}) AS day", STATUS, TIME
    )
    events_table = DistinctTable(
        spark, folders.join(stream_dir, "marks"), events.schema, ["order_id", "day"]
    )
    high_water_mark_table = KeyedTable(
        spark, folders.join(stream_dir, "clock"), _CLOCK_SCHEMA, ["name"]
    )
    alert_keys = ["order_id", "acknowledged_at"]
    alerts_table = KeyedTable(
        spark,
        folders.join(stream_dir, "alerts"),
        _ALERT_SCHEMA,
        alert_keys,
        locate_by=alert_keys,
    )

    def update_high_water_mark(
        batch_df: DataFrame, batch_id: int
    ) -> tuple[datetime | None, datetime | None]:
        previous_time = (
            high_water_mark_table.read(before=batch_id).agg(F.max("latest")).first()[0]
        )
        current_time = max(
            filter(None, (previous_time, batch_df.agg(F.max(TIME)).first()[0])),
            default=None,
        )
        high_water_mark_table.upsert(
            batch_id,
            create_local_df(spark, [("event time", current_time)], _CLOCK_SCHEMA),
        )
        return previous_time, current_time

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = events_table.add(
            batch_id, batch_df.filter(has_timed_status_sql("Acknowledged", "Completed"))
        )
        previous_time, current_time = update_high_water_mark(batch_df, batch_id)
        if current_time is None:
            return
        affected_requests = new_events
        if previous_time is not None:
            first_day, last_day = (
                lit((time - timeout).date()) for time in (previous_time, current_time)
            )
            days = spark.range(1).select(
                explode(sequence(first_day, last_day)).alias("day")
            )
            candidates = events_table.matching(days, before=batch_id)
            timed_out = col(TIME).between(
                timestamp_ntz_literal(previous_time - timeout),
                timestamp_ntz_literal(current_time - timeout),
            )
            affected_requests = new_events.union(
                candidates.filter(has_timed_status_sql("Acknowledged")).filter(
                    timed_out
                )
            )
        affected_requests = materialize(affected_requests.select("order_id").distinct())
        event_history = new_events.union(
            events_table.matching(affected_requests, before=batch_id)
        )
        overdue = find_overdue_acknowledgements(event_history, current_time, timeout)
        alerts_table.replace(
            batch_id, alerts_table.read(among=affected_requests), overdue
        )

    run_foreach_batch(events, stream_dir, pace, process_batch)
    return alerts_table.read()


def find_overdue_acknowledgements(
    events: DataFrame, current_time: datetime, timeout: timedelta
) -> DataFrame:
    """Return acknowledgements whose next completion, or ``current_time`` if none, is over ``timeout`` later.

    ``events`` holds distinct Acknowledged and Completed events. Each request is scanned in
    descending time order, so the running minimum completion time is the next completion.
    """
    completion_time = when(col(STATUS) == "Completed", col(TIME))
    descending_order = [desc(TIME), desc(STATUS)]
    with_next_completion = with_preceding_aggregate(
        events, ["order_id"], descending_order, F.min, completion_time, "completed_at"
    )
    elapsed = coalesce("completed_at", timestamp_ntz_literal(current_time)) - col(TIME)
    overdue = with_next_completion.filter(
        (col(STATUS) == "Acknowledged") & (elapsed > timeout)
    )
    return overdue.select(
        "order_id", col(TIME).alias("acknowledged_at"), "completed_at"
    )
