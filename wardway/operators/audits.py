"""Data quality checks for the event log, lookup tables and derived trips."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lead,
    try_divide,
    when,
)

from wardway.functions.clock import MINUTE, legacy_length, whole_seconds
from wardway.functions.names import clean_name
from wardway.operators.events import (
    LOCATION_ID,
    COMPLETED_REQUEST_FILTER,
    REQUEST,
    STAGES,
    TIME,
    TRAVEL_STAGES,
    has_status_sql,
    has_timed_status_sql,
)
from wardway.operators.grouping import Census
from wardway.operators.ordered import with_lead_lag
from wardway.operators.pairs import PAIR_KEYS
from wardway.operators.relational import COPIES_PER_CHUNK, aggregate, join_both_ends
from wardway.operators.trips import OUTCOMES, latest_per_status
from wardway.schemas import EVENT_COLUMNS
from wardway.session import materialize
from wardway.settings import Settings


def classify_rows(log: DataFrame, locations: DataFrame) -> DataFrame:
    """Label each log row with an ``outcome``: 'accepted' or its first rejection reason.

    Full rows are scanned once and shuffled once, by request, to collect each event's load times.
    Events of hot request keys are salted instead and counted per input partition. Only those
    partial counts are shuffled again.
    """
    key_stats = Census.take(log, [REQUEST])
    hot_key_filter = key_stats.crowded
    rows = log.selectExpr(
        f"struct({', '.join(EVENT_COLUMNS)}) AS event",
        "loaded_at",
        f"{hot_key_filter or 'false'} AS is_crowded",
    )
    partition_key = f"event.{REQUEST}"
    if hot_key_filter:
        partition_key = (
            f"IF(is_crowded, xxhash64(event, spark_partition_id()), {partition_key})"
        )
    # Put the hash before the event so that sorting rarely has to compare full event structs.
    events = aggregate(
        key_stats.deal(rows.withColumn("lot", expr(partition_key)), ["lot"]),
        [
            "lot",
            "xxhash64(event)",
            "event",
            "IF(is_crowded, loaded_at, NULL) AS loaded_at",
        ],
        copies="count(*)",
        loads="collect_list(IF(is_crowded, NULL, struct(isnull(loaded_at) AS last, loaded_at)))",
    )
    known_ids = (
        locations.selectExpr("location_id AS loc", "true AS known").dropna().distinct()
    )
    joined = join_both_ends(events, known_ids, f"event.{LOCATION_ID}", "loc")
    passthrough_cols = ["event", "from_known", "to_known"]
    copies = (
        joined.filter("size(loads) = copies")
        .selectExpr(*passthrough_cols, "posexplode(sort_array(loads)) AS (copy, load)")
        .selectExpr(*passthrough_cols, "load.loaded_at", "copy > 0 AS is_repeat")
    )
    if hot_key_filter:
        partial_counts = joined.filter("size(loads) < copies")
        counts = aggregate(
            partial_counts, [*passthrough_cols, "loaded_at"], copies="sum(copies)"
        )
        copies = copies.unionByName(expand_copies(counts))
    outcome_sql = f"""CASE
        WHEN is_repeat THEN 'repeat'
        WHEN ({has_status_sql(*STAGES)}) IS NOT TRUE THEN 'bad_status'
        WHEN {TIME} IS NULL OR transport_date IS NULL THEN 'no_time'
        WHEN region_name IS NULL THEN 'no_region'
        WHEN from_known AND to_known THEN 'accepted'
        ELSE 'unknown_location'
    END"""
    return copies.select("event.*", "*").selectExpr(
        *log.columns, f"{outcome_sql} AS outcome"
    )


def expand_copies(load_counts: DataFrame) -> DataFrame:
    """Explode each ``event`` and load into ``copies`` rows and flag duplicates as ``is_repeat``.

    The flag is false for exactly one copy of each event, from its earliest load. Counts are split
    into chunks, and only the first chunks of an event's loads must be colocated, so even a heavily
    duplicated event does not overload a single task.
    """
    chunks = load_counts.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {COPIES_PER_CHUNK})) AS first"
    )
    first_load_sql = "min(loaded_at) OVER (PARTITION BY xxhash64(event), first, event)"
    copy_index_sql = (
        f"explode(sequence(first, least(first + {COPIES_PER_CHUNK}, copies) - 1))"
    )
    return (
        chunks.selectExpr("*", f"loaded_at <=> {first_load_sql} AS is_earliest")
        .selectExpr("*", f"{copy_index_sql} AS copy")
        .withColumn("is_repeat", expr("copy > 0 OR NOT is_earliest"))
        .drop("copies", "first", "is_earliest", "copy")
    )


def completeness(df: DataFrame) -> DataFrame:
    """Compute the count and share of non-null values per column in a single pass."""
    non_null_counts = ", ".join(f"'{name}', count({name})" for name in df.columns)
    return (
        df.selectExpr("count(*) AS total_rows", f"map({non_null_counts}) AS filled")
        .selectExpr("total_rows", "explode(filled) AS (column_name, filled_rows)")
        .select("column_name", "total_rows", "filled_rows")
        .withColumn("filled_share", try_divide("filled_rows", "total_rows"))
    )


def outcome_shares(outcomes: DataFrame) -> DataFrame:
    """Compute the count and share of requests for each observed outcome."""
    counts = [
        count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    return (
        outcomes.agg(count("*").alias("total"), *counts)
        .unpivot("total", list(OUTCOMES), "outcome", "requests")
        .filter("requests > 0")
        .selectExpr("outcome", "requests", "requests / total AS share")
    )


def find_unmatched_ids(events: DataFrame, location_map: DataFrame) -> DataFrame:
    """Find referenced location ids missing a department or unit, with reason and request counts."""
    coverage = location_map.groupBy(F.col("loc").alias("location_id")).agg(
        expr("bool_or(dept IS NOT NULL) AS has_dept"),
        expr("bool_or(dept IS NOT NULL AND unit IS NOT NULL) AS has_unit"),
    )
    reason = (
        when(isnull("has_dept"), "unknown_location")
        .when(~F.col("has_dept"), "no_department")
        .when(~F.col("has_unit"), "no_unit")
    )
    location_refs = events.selectExpr(
        REQUEST,
        "stack(2, transport_from_location_id, true, transport_to_location_id, false)"
        " AS (location_id, is_origin)",
    )
    return (
        location_refs.join(materialize(coverage), "location_id", "left")
        .select("location_id", reason.alias("reason"), "is_origin", REQUEST)
        .dropna()
        .distinct()
        .groupBy("location_id", "reason")
        .agg(
            expr("count_if(is_origin) AS requests_from"),
            expr("count_if(NOT is_origin) AS requests_to"),
        )
    )


def find_unmatched_names(
    events: DataFrame, departments: DataFrame, settings: Settings
) -> DataFrame:
    """Find cleaned location names with no department, and any match in the cleaned lookup."""
    name_cols = ("transport_from_location", "transport_to_location")
    names = explode(array(*[clean_name(col, settings.token) for col in name_cols]))
    clean_lookup = departments.groupBy(
        clean_name("loc", settings.token).alias("location_name")
    ).agg(F.min("dept").alias("repaired_dept"))
    return (
        events.select(REQUEST, names.alias("location_name"))
        .dropna()
        .join(
            departments.selectExpr("loc AS location_name"), "location_name", "left_anti"
        )
        .groupBy("location_name")
        .agg(count_distinct(REQUEST).alias("requests"))
        .join(clean_lookup, "location_name", "left")
    )


def find_duplicate_keys(lookup: DataFrame, key: str) -> DataFrame:
    """Find duplicate keys, with the total and distinct row counts for each."""
    return (
        lookup.groupBy([lookup[f"`{name}`"] for name in lookup.columns])
        .agg(count("*").alias("_copies"))
        .groupBy(F.col(key).cast("string").alias("key_text"))
        .agg(F.sum("_copies").alias("key_rows"), count("*").alias("variants"))
        .filter("key_rows > 1")
    )


def find_handovers(events: DataFrame) -> DataFrame:
    """Find completed requests not acknowledged, started and completed by the same transporter."""
    trip_events = events.filter(COMPLETED_REQUEST_FILTER).filter(
        has_timed_status_sql(*TRAVEL_STAGES)
    )
    latest = latest_per_status(trip_events, TRAVEL_STAGES, ["transporter_id"]).dropna()
    handovers = latest.filter(
        "acknowledged.details != completed.details OR in_progress.details != completed.details"
    )
    return handovers.select(
        "order_id",
        F.col("acknowledged.details.transporter_id").alias("acknowledged_by"),
        F.col("in_progress.details.transporter_id").alias("started_by"),
        F.col("completed.details.transporter_id").alias("completed_by"),
        (whole_seconds("acknowledged.at", "completed.at") / MINUTE).alias("duration"),
    )


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Find trips that end after their transporter acknowledged the next trip.

    The preceding trip and the two following trips are included for context.
    """

    def build_overlap_columns(window: WindowSpec) -> dict[str, Column]:
        def overlaps_next(offset: int) -> Column:
            completed_at = lead("completed_at", offset).over(window)
            return completed_at > lead("acknowledged_at", offset + 1).over(window)

        return {
            "next_acknowledged_at": lead("acknowledged_at").over(window),
            "preassign_flag": overlaps_next(0).cast("int"),
            "nearby": overlaps_next(1)
            | overlaps_next(0)
            | overlaps_next(-1)
            | overlaps_next(-2),
        }

    spans = materialize(
        trips.select("order_id", "transporter_id", "acknowledged_at", "completed_at")
    )
    flagged = with_lead_lag(
        spans,
        ["transporter_id"],
        ["acknowledged_at", "order_id"],
        2,
        build_overlap_columns,
    )
    return flagged.filter("nearby").drop("nearby")


def find_legacy_unit_errors(trips: DataFrame) -> DataFrame:
    """Find name-based trips whose duration differs under the legacy per-leg time unit selection."""
    first_leg = legacy_length("acknowledged_at", "in_progress_at")
    second_leg = legacy_length("in_progress_at", "completed_at")
    legacy = (first_leg + second_leg).alias("legacy_duration")
    return trips.select("order_id", *PAIR_KEYS, "duration", legacy).filter(
        "duration != legacy_duration"
    )


def reconcile_trips(by_id: DataFrame, by_name: DataFrame) -> DataFrame:
    """Compare id-based and name-based trip durations per request using a full outer join."""
    found_in = (
        when(isnull("duration_by_name"), "by_id")
        .when(isnull("duration_by_id"), "by_name")
        .otherwise("both")
    )
    difference = F.round((F.col("duration_by_id") - F.col("duration_by_name")) * MINUTE)
    return (
        by_id.selectExpr("order_id", "duration AS duration_by_id")
        .join(
            by_name.selectExpr("order_id", "duration AS duration_by_name"),
            "order_id",
            "full",
        )
        .select(
            "order_id",
            found_in.alias("found_in"),
            "duration_by_id",
            "duration_by_name",
            difference.cast("long").alias("difference_seconds"),
        )
    )
