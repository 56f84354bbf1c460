"""Filter status events and enrich them with departments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull

from wardway.functions.names import clean_name
from wardway.functions.numbers import presence_flag
from wardway.operators.relational import distinct_rows, join_both_ends, lookup_join
from wardway.schemas import EXTRACT_COLUMNS, SNAPSHOT_COLUMNS
from wardway.settings import Settings

REQUEST = "transport_request_id"
STATUS = "assignment_status"
TIME = "event_instant_local_dttm"
LOCATION_ID = "transport_{end}_location_id"
LOCATION_NAME = "transport_{end}_location"

# Request stages, in lifecycle order.
STAGES = (
    "Future",
    "Pending",
    "Postponed",
    "Assigned",
    "Acknowledged",
    "Delayed",
    "In Progress",
    "Completed",
)
# Stages used to compute trip durations.
TRAVEL_STAGES = ("Acknowledged", "In Progress", "Completed")

_COLUMN_ALIASES = {REQUEST: "order_id", TIME: "datetime"}


def in_region(settings: Settings) -> Column:
    """Return a predicate matching the configured hospital, or any non-null one if unset."""
    if settings.region is None:
        return isnotnull("region_name")
    return F.col("region_name") == settings.region


def select_period(events: DataFrame, settings: Settings) -> DataFrame:
    """Filter events to the configured region and service date range."""
    return events.filter(in_region(settings)).filter(
        f"transport_date >= TIMESTAMP_NTZ '{settings.start}'"
        f" AND transport_date < TIMESTAMP_NTZ '{settings.end}'"
    )


def has_status_sql(*statuses: str) -> str:
    """Return a SQL predicate for an exact match on any of the given statuses."""
    return f"{STATUS} IN ({', '.join(map(repr, statuses))})"


def has_timed_status_sql(*statuses: str) -> str:
    """Return a SQL predicate for an exact status match with a non-null event timestamp."""
    return f"{has_status_sql(*statuses)} AND {TIME} IS NOT NULL"


COMPLETED_REQUEST_FILTER = "current_status = 'Completed'"

# Matches travel-stage events of completed one-way patient trips, with no cancellation or delay.
PLAIN_PATIENT_TRIP_FILTER = f"""
    {COMPLETED_REQUEST_FILTER} AND {has_status_sql(*TRAVEL_STAGES)} AND transport_type = 'Patient'
    AND round_trip_yn IS NULL AND cancel_event_dttm IS NULL AND transport_delay_reason IS NULL
"""


def with_departments(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Join a lookup keyed by location id (``loc``) on each event's origin and destination."""
    return join_both_ends(events, locations, LOCATION_ID, "loc")


def with_clean_names(events: DataFrame, settings: Settings) -> DataFrame:
    """Normalize the origin and destination location names."""
    name_cols = [LOCATION_NAME.format(end=end) for end in ("from", "to")]
    return events.withColumns(
        {col: clean_name(col, settings.token) for col in name_cols}
    )


def enrich_by_id(
    events: DataFrame, location_map: DataFrame, rules: DataFrame
) -> DataFrame:
    """Deduplicate events, join all matching departments, units and rules, and flag ``eligible``.

    The events and the lookup are deduplicated separately. This is equivalent to deduplicating after
    the join but keeps the description columns out of the shuffle.
    """
    locations = location_map.select(
        "loc", "dept", "loc_desc", "dept_desc", "unit"
    ).distinct()
    deduplicated = distinct_rows(events.selectExpr(*EXTRACT_COLUMNS), [REQUEST])
    enriched = with_departments(deduplicated, locations)
    not_null = [
        f"{name} IS NOT NULL"
        for name in ("from_dept", "to_dept", "from_unit", "to_unit")
    ]
    eligible_sql = " AND ".join(
        [COMPLETED_REQUEST_FILTER, f"{STATUS} != 'Pending'", *not_null]
    )
    return (
        lookup_join(enriched, rules, ["from_unit", "to_unit"])
        .withColumn("eligible", expr(f"({eligible_sql}) IS TRUE"))
        .withColumnsRenamed(_COLUMN_ALIASES)
    )


def enrich_by_name(
    events: DataFrame, location_map: DataFrame, settings: Settings
) -> DataFrame:
    """Clean names, deduplicate events, join all matching departments and flag ``eligible``."""
    cleaned = with_clean_names(events.selectExpr(*SNAPSHOT_COLUMNS), settings)
    deduplicated = distinct_rows(cleaned, [REQUEST])
    flags = {
        "addl_requirements_flag": presence_flag("additional_requirements"),
        "eligible": expr(f"({PLAIN_PATIENT_TRIP_FILTER}) IS TRUE"),
    }
    enriched = join_both_ends(deduplicated, location_map, LOCATION_NAME, "loc")
    return enriched.withColumns(flags).withColumnsRenamed(_COLUMN_ALIASES)
