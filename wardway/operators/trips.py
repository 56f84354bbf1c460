"""Build trips and their durations from status events.

A single aggregation selects the latest event per request and status. It is the only shuffle of the
event log, and each task processes a bounded number of events. Skewed requests are pre-aggregated
before the shuffle, so each emits only one row per input partition. All subsequent transformations
are row-level operations on one row per request.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from wardway.functions.clock import MINUTE, legacy_length, whole_minutes, whole_seconds
from wardway.functions.numbers import presence_flag
from wardway.functions.ranking import newest_first, sort_key_time_sql, youngest_first
from wardway.operators.events import (
    COMPLETED_REQUEST_FILTER,
    PLAIN_PATIENT_TRIP_FILTER,
    REQUEST,
    STAGES,
    STATUS,
    TIME,
    TRAVEL_STAGES,
    has_status_sql,
    has_timed_status_sql,
    with_clean_names,
    with_departments,
)
from wardway.operators.grouping import reduce_by
from wardway.operators.relational import aggregate, join_both_ends, prefilter_by_ids
from wardway.schemas import EXTRACT_COLUMNS
from wardway.session import materialize
from wardway.settings import Settings

REQUIRED_STAGES = ("Assigned", *TRAVEL_STAGES)
HOLD_STAGES = ("Postponed", "Delayed", "Future")
OPEN_STAGES = ("Pending", "Assigned", "Acknowledged", "In Progress")
MISSING_MODE = "Missing"

# Possible request outcomes, in rule evaluation order.
OUTCOMES = (
    "not_completed",
    "unmapped",
    "missing_status",
    "split",
    "held",
    "not_positive",
    "trip",
)

# These columns must match across the events of a trip.
_DETAIL_COLUMNS = [
    name for name in EXTRACT_COLUMNS if name not in (REQUEST, STATUS, TIME)
]
_TRIP_STAGES = (*REQUIRED_STAGES, *HOLD_STAGES)
_MAPPED_FILTER = "from_dept IS NOT NULL AND to_dept IS NOT NULL"


def stage_name(status: str) -> str:
    """Convert a status to its event column name, e.g. 'In Progress' to ``in_progress``."""
    return status.lower().replace(" ", "_")


def latest_per_status(
    events: DataFrame,
    statuses: Sequence[str],
    detail_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    also: Sequence[Column] = (),
    sort_key: Callable[[str, Sequence[str]], Column] = newest_first,
    sizing_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per request (``order_id``) with the latest event of each status as a struct.

    ``sort_key`` builds each struct from the timestamp and ``detail_cols``, which also break ties.
    ``group_cols`` adds grouping columns and ``also`` adds aggregates. ``events`` may be a stream.
    Optionally pass the events before any lookup joins as ``sizing_df`` for a cheaper row count.
    """
    latest_aggs = [
        expr(
            f"min(_event) FILTER (WHERE {STATUS} = '{status}') AS {stage_name(status)}"
        )
        for status in statuses
    ]

    def aggregate_by_request(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("_event", sort_key(TIME, detail_cols))
        return keyed_df.groupBy(expr(f"{REQUEST} AS order_id"), *group_cols).agg(
            *latest_aggs, *also
        )

    return reduce_by(events, [REQUEST], aggregate_by_request, sizing_df)


def latest_events(events: DataFrame) -> DataFrame:
    """Deduplicate to the latest full row per request and status, including unknown statuses."""
    latest_agg = F.min(newest_first(TIME, _DETAIL_COLUMNS)).alias("kept")
    latest_df = reduce_by(
        events, [REQUEST], lambda df: df.groupBy(REQUEST, STATUS).agg(latest_agg)
    )
    detail_exprs = [f"kept.details.{name}" for name in _DETAIL_COLUMNS]
    flattened_df = latest_df.selectExpr(
        REQUEST, STATUS, f"kept.at AS {TIME}", *detail_exprs
    )
    return flattened_df.select(EXTRACT_COLUMNS)


def pivot_statuses(events: DataFrame) -> DataFrame:
    """Pivot the latest stage timestamps into one row per request and version of its details.

    If a request's transporter, mode or destination changed, it gets one row for each version that
    contains the latest event of at least one stage.
    """
    latest_df = latest_per_status(
        events.filter(has_status_sql(*STAGES)), STAGES, _DETAIL_COLUMNS
    )
    stages = [stage_name(status) for status in STAGES]
    exploded_df = latest_df.selectExpr(
        "order_id", f"posexplode(array({', '.join(stages)})) AS (place, kept)"
    )
    timestamp_aggs = {
        f"{stage}_at": f"max(kept.at) FILTER (WHERE place = {index})"
        for index, stage in enumerate(stages)
    }
    # The data is still partitioned by request, so this aggregation avoids a second shuffle.
    versions_df = aggregate(
        exploded_df.dropna(), ["order_id", "kept.details AS details"], **timestamp_aggs
    )
    return versions_df.selectExpr(
        "order_id", *[f"details.{name}" for name in _DETAIL_COLUMNS], *timestamp_aggs
    )


def model_attributes() -> dict[str, Column]:
    """Return the transport mode and requirements flag expressions the duration models expect."""
    return {
        "transport_mode": expr(f"coalesce(transport_mode, '{MISSING_MODE}')"),
        "additional_requirements_flag": presence_flag("additional_requirements"),
    }


def assess_requests(
    events: DataFrame,
    departments: DataFrame,
    settings: Settings,
    group_cols: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the trip columns and ``outcome`` for each request with at least one usable event.

    The outcome is 'trip' or the first failed validation rule: 'missing_status', 'split' (event
    details do not match), 'held' (postponed, delayed and scheduled ahead) or 'not_positive'.
    ``events`` must already be filtered to the region in ``settings``.
    """
    latest_df = _latest_usable_events(events, departments, settings, group_cols, also)
    return _with_outcome(latest_df, departments, settings)


def assess_by_load(
    events: DataFrame, departments: DataFrame, settings: Settings, load_col: str
) -> DataFrame:
    """Return the ``assess_requests`` result as of each load with a usable event for the request.

    Events are first aggregated by request and ``load_col``, so the window spans loads, not events.
    """
    running_latest = {
        stage: expr(f"min({stage}) OVER (PARTITION BY order_id ORDER BY {load_col})")
        for stage in map(stage_name, _TRIP_STAGES)
    }
    latest_df = _latest_usable_events(events, departments, settings, [load_col], ())
    return _with_outcome(latest_df.withColumns(running_latest), departments, settings)


def trips_by_id(
    events: DataFrame,
    departments: DataFrame,
    settings: Settings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per valid completed trip, with departments joined on location id.

    ``duration`` is the time from acknowledgement to completion, in minutes. ``duration_seconds`` is
    the same interval in integer seconds, so sums are exact regardless of aggregation order.
    """
    assessed_df = assess_requests(events, departments, settings, group_cols)
    return assessed_df.filter("outcome = 'trip'").drop("outcome")


def request_outcomes(
    events: DataFrame, departments: DataFrame, settings: Settings
) -> DataFrame:
    """Return the outcome of every request, including 'not_completed' and 'unmapped' requests."""
    usable_filter = f"{_event_filter_sql(settings)} AND {_MAPPED_FILTER}"
    enriched_df = with_departments(events, departments).withColumn(
        STATUS, expr(f"IF({usable_filter} AND {TIME} IS NOT NULL, {STATUS}, NULL)")
    )
    flag_aggs = [
        expr(f"any({_event_filter_sql(settings)}) AS wanted"),
        expr(f"any({usable_filter}) AS mapped"),
    ]
    detail_cols = _varying_details(settings)
    latest_df = latest_per_status(
        enriched_df, _TRIP_STAGES, detail_cols, (), flag_aggs, youngest_first, events
    )
    return _with_outcome(latest_df, departments, settings).selectExpr(
        "order_id",
        "CASE WHEN mapped THEN outcome WHEN wanted THEN 'unmapped' ELSE 'not_completed' END"
        " AS outcome",
    )


def open_requests(events: DataFrame) -> DataFrame:
    """Return requests whose latest event has an open status, with that event's details."""
    detail_cols = [name for name in _DETAIL_COLUMNS if name != "transporter_id"]
    is_open = col("current_status").isin(*OPEN_STAGES)
    candidate_ids_df = materialize(events.filter(is_open).select(REQUEST).distinct())
    latest_df = (
        prefilter_by_ids(events, candidate_ids_df)
        .groupBy(expr(f"{REQUEST} AS order_id"))
        .agg(F.min(newest_first(TIME, detail_cols))["details"].alias("details"))
    )
    flattened_df = latest_df.selectExpr(
        "order_id", *[f"details.{name}" for name in detail_cols]
    )
    return flattened_df.filter(is_open).withColumns(model_attributes())


def trips_by_name(
    events: DataFrame, departments: DataFrame, settings: Settings
) -> DataFrame:
    """Return one-way patient trips in whole minutes, with departments joined on location name."""
    requests = travelled_by_name(events, departments, settings)
    return with_whole_durations(requests, lit(settings.legacy_units))


def travelled_by_name(
    events: DataFrame, departments: DataFrame, settings: Settings
) -> DataFrame:
    """Return one-way patient requests with three matching travel events and known locations."""
    cleaned_df = with_clean_names(
        events.filter(PLAIN_PATIENT_TRIP_FILTER), settings
    ).withColumnsRenamed(
        {
            "transport_from_location": "from_location",
            "transport_to_location": "to_location",
        }
    )
    detail_cols = ["from_location", "to_location", "transporter_id"]
    consistent_df = latest_per_status(cleaned_df, TRAVEL_STAGES, detail_cols).filter(
        _details_match_sql(TRAVEL_STAGES, detail_cols, settings)
    )
    requests = _flatten_events(consistent_df, TRAVEL_STAGES, detail_cols)
    return join_both_ends(requests, departments, "{end}_location", "loc").filter(
        _MAPPED_FILTER
    )


def with_whole_durations(requests: DataFrame, use_legacy_units: Column) -> DataFrame:
    """Add both leg durations in whole minutes or legacy units, keeping only positive totals."""

    def leg_duration(start: str, end: str) -> Column:
        return when(use_legacy_units, legacy_length(start, end)).otherwise(
            whole_minutes(start, end)
        )

    leg_durations = {
        "ack_to_ip": leg_duration("acknowledged_at", "in_progress_at"),
        "ip_to_completed": leg_duration("in_progress_at", "completed_at"),
    }
    total_sql = "(ack_to_ip + ip_to_completed)"
    return (
        requests.withColumns(leg_durations)
        .selectExpr(
            "*",
            f"{total_sql} AS duration",
            f"{total_sql} * {MINUTE} AS duration_seconds",
        )
        .filter("duration > 0")
    )


def _latest_usable_events(
    events: DataFrame,
    departments: DataFrame,
    settings: Settings,
    group_cols: Sequence[str],
    also: Sequence[Column],
) -> DataFrame:
    usable_df = events.filter(
        f"{_event_filter_sql(settings)} AND {has_timed_status_sql(*_TRIP_STAGES)}"
    )
    mapped_df = with_departments(usable_df, departments).filter(_MAPPED_FILTER)
    detail_cols = _varying_details(settings)
    return latest_per_status(
        mapped_df,
        _TRIP_STAGES,
        detail_cols,
        group_cols,
        also,
        youngest_first,
        usable_df,
    )


def _varying_details(settings: Settings) -> list[str]:
    """Return the detail columns to shuffle, excluding those that are constant after filtering."""
    constant_cols = (
        ["current_status"]
        if settings.region is None
        else ["current_status", "region_name"]
    )
    return [name for name in _DETAIL_COLUMNS if name not in constant_cols]


def _with_outcome(
    latest_df: DataFrame, departments: DataFrame, settings: Settings
) -> DataFrame:
    hold_count_sql = " + ".join(
        f"int({stage} IS NOT NULL AND {stage}.details <=> completed.details)"
        for stage in map(stage_name, HOLD_STAGES)
    )
    detail_cols = _varying_details(settings)
    match_sql = _details_match_sql(REQUIRED_STAGES, detail_cols, settings)
    flattened_df = _flatten_events(
        latest_df,
        REQUIRED_STAGES,
        detail_cols,
        f"{hold_count_sql} AS holds",
        f"{match_sql} AS agreed",
    )
    # This filter makes the lookup identical to the pre-aggregation one, so Spark can reuse it.
    enriched_df = with_departments(flattened_df, departments.filter("dept IS NOT NULL"))
    leg_durations = {
        "first_leg": whole_seconds("acknowledged_at", "in_progress_at"),
        "second_leg": whole_seconds("in_progress_at", "completed_at"),
    }
    return enriched_df.withColumns(leg_durations | model_attributes()).selectExpr(
        "* EXCEPT (agreed, first_leg, second_leg)",
        f"first_leg / {MINUTE} AS ack_to_ip",
        f"second_leg / {MINUTE} AS ip_to_completed",
        f"first_leg / {MINUTE} + second_leg / {MINUTE} AS duration",
        "first_leg + second_leg AS duration_seconds",
        "hour(assigned_at) AS hour_assigned",
        "dayofweek(assigned_at) AS day_assigned",
        f"""CASE
            WHEN assigned_at IS NULL OR first_leg + second_leg IS NULL THEN 'missing_status'
            WHEN NOT agreed THEN 'split'
            WHEN holds >= {1 if settings.drop_any_hold else len(HOLD_STAGES)} THEN 'held'
            WHEN first_leg + second_leg <= 0 THEN 'not_positive'
            ELSE 'trip'
        END AS outcome""",
    )


def _flatten_events(
    latest_df: DataFrame,
    statuses: Sequence[str],
    detail_cols: Sequence[str],
    *extra_exprs: str,
) -> DataFrame:
    """Flatten the event structs into status timestamps and the Completed event's details."""
    struct_cols = set(map(stage_name, STAGES))
    return latest_df.selectExpr(
        *[
            name
            for name in latest_df.columns
            if name not in struct_cols and name not in detail_cols
        ],
        *[
            f"{sort_key_time_sql(stage)} AS {stage}_at"
            for stage in map(stage_name, statuses)
        ],
        *[f"completed.details.{name}" for name in detail_cols],
        *extra_exprs,
    )


def _event_filter_sql(settings: Settings) -> str:
    conditions = [COMPLETED_REQUEST_FILTER]
    if settings.patients_only:
        conditions.append("transport_type = 'Patient'")
    if settings.one_way_only:
        conditions.append("round_trip_yn IS NULL")
    return " AND ".join(conditions)


def _details_match_sql(
    statuses: Sequence[str], detail_cols: Sequence[str], settings: Settings
) -> str:
    """Build a null-safe SQL predicate that each status's details match the Completed event's."""
    compare_fields = ["details"]
    if settings.keep_handovers:
        compare_fields = [
            f"details.{name}" for name in detail_cols if name != "transporter_id"
        ]
    stages = [stage_name(status) for status in statuses if status != "Completed"]
    return " AND ".join(
        f"{stage}.{field} <=> completed.{field}"
        for stage in stages
        for field in compare_fields
    )
