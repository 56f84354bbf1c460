"""Jobs that aggregate status events into one record per request."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wardway import folders
from wardway.operators import trips
from wardway.operators.events import REQUEST, STAGES, with_departments
from wardway.operators.relational import aggregate, prefilter_by_ids
from wardway.plans.loading import STORED_TRIPS, TRIP_ORIGIN, Loader
from wardway.schemas import EXTRACT_COLUMNS
from wardway.session import materialize, tidy
from wardway.settings import BY_ID, BY_NAME, Settings
from wardway.sources import sinks
from wardway.sources.incremental import KeyedTable, diff_by_key
from wardway.sources.tables import Inputs

TRIP_COLUMNS = [
    "order_id",
    "transporter_id",
    "transport_from_location_id",
    "transport_to_location_id",
    "from_dept",
    "to_dept",
    "assigned_at",
    "acknowledged_at",
    "in_progress_at",
    "completed_at",
    "ack_to_ip",
    "ip_to_completed",
    "duration",
    "transport_type",
    "transport_mode",
    "request_source",
    "transport_from_type",
    "transport_to_type",
    "additional_requirements",
    "additional_requirements_flag",
    "hour_assigned",
    "day_assigned",
]

LOAD_CUTOFFS = (date(2017, 10, 1), date(2018, 1, 1), date(2018, 4, 1))
IDS_PER_RANGE = 1024

# Keys of a logical partition that is merged as a unit: one batch's rows in one request id range.
_PART_KEYS = ["load", "id_range"]
_REPORT_SCHEMA = (
    "load int, id_range bigint, order_id bigint, change string, from_dept bigint, to_dept bigint,"
    " duration double"
)


@tidy
def trips_by_id(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Build one trip with durations per completed request, joining departments on location id."""
    return Loader(spark, inputs, settings).trips().selectExpr(*TRIP_COLUMNS)


@tidy
def store_trips(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    output_dir: str | None = None,
) -> DataFrame:
    """Precompute and store the id-based trips for other jobs to read via ``Inputs.trip_store``.

    Scanning and shuffling the event log dominates a job's cost, and the trips are a small fraction
    of its size. The provenance metadata (rules and inputs) is written last, so the output of an
    interrupted run is never used.
    """
    folder = sinks.resolve_output_dir(spark, output_dir)
    loader = Loader(spark, inputs, settings)
    provenance = loader.trip_origin()
    trips_df = loader.assemble_trips()
    output_df = trips_df.selectExpr(
        *TRIP_COLUMNS, "duration_seconds", "round_trip_yn", "holds"
    )
    sinks.write_document(spark, {}, folder, TRIP_ORIGIN)
    stored_df = sinks.write_table(output_df, folder, STORED_TRIPS)
    sinks.write_document(spark, provenance, folder, TRIP_ORIGIN)
    return stored_df


@tidy
def trips_by_name(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_NAME
) -> DataFrame:
    """Build one-way patient trips timed in whole minutes, joining departments on location name."""
    return (
        Loader(spark, inputs, settings)
        .trips_by_name()
        .select(
            "order_id",
            "transporter_id",
            "from_location",
            "to_location",
            "from_dept",
            "to_dept",
            "acknowledged_at",
            "in_progress_at",
            "completed_at",
            "ack_to_ip",
            "ip_to_completed",
            "duration",
        )
    )


@tidy
def latest_status_events(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Deduplicate the event log, keeping the latest event for each request and status."""
    return trips.latest_events(Loader(spark, inputs, settings).events())


@tidy
def status_pivot(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Pivot to one row per request, completed or not, with the latest timestamp of each status."""
    return trips.pivot_statuses(Loader(spark, inputs, settings).events()).select(
        "order_id",
        "transporter_id",
        "transport_from_location_id",
        "transport_to_location_id",
        "transport_mode",
        "current_status",
        *[f"{trips.stage_name(status)}_at" for status in STAGES],
    )


@tidy
def trip_table_upsert(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally upsert each batch into the ``trips`` table and return the changelog.

    The event log is split into batches by ``loaded_at`` at the ``cutoffs``. Rows with a null load
    time belong to the first batch. Each completed batch is checkpointed with a checksum per request
    id range. Later runs, including restarts after an interruption, merge only the ranges whose
    checksum is new or has changed, under the same batch number. Rows can therefore arrive in any
    order and with any load time, and the result always matches a full recompute. The checksum
    detects inserted and deleted rows, and changes to the lookups or to columns that trips depend on.
    """
    loader = Loader(spark, inputs, settings)
    folder = folders.join(sinks.resolve_output_dir(spark, output_dir), "trips")
    sinks.claim_output_dir(
        spark, folder, settings.trip_rules() | {"cutoffs": sorted(map(str, cutoffs))}
    )
    cutoff_flags = [
        f"int((loaded_at >= TIMESTAMP_NTZ '{cutoff}') IS TRUE)" for cutoff in cutoffs
    ]
    events = loader.events().selectExpr(
        "*", f"{' + '.join(['1', *cutoff_flags])} AS load", _id_range_sql(REQUEST)
    )
    departments = materialize(loader.department_by_id())

    checksums = _cumulative_range_checksums(with_departments(events, departments))
    checkpoint_table = KeyedTable(
        spark, folders.join(folder, "merged"), checksums.schema, _PART_KEYS
    )
    stale_ranges = materialize(
        diff_by_key(checkpoint_table.read(), checksums, _PART_KEYS).filter(
            "action != 'keep'"
        )
    )
    changelog = KeyedTable(
        spark, folders.join(folder, "report"), _REPORT_SCHEMA, [*_PART_KEYS, "order_id"]
    )
    # Safe to collect: there is only one row per batch.
    pending_batches = sorted(
        stale_ranges.groupBy("load").agg(F.min("id_range"), F.max("id_range")).collect()
    )
    if pending_batches:
        batch_ids, min_ranges, max_ranges = zip(*pending_batches)
        in_id_bounds = col(REQUEST).between(
            min(min_ranges), max(max_ranges) + IDS_PER_RANGE - 1
        )
        affected_events = prefilter_by_ids(
            events.filter(in_id_bounds), stale_ranges.select("id_range")
        )
        versions = materialize(_versions(affected_events, departments, settings))
        changes = _changes(versions).join(stale_ranges, _PART_KEYS, "left_semi")
        changelog.replace(
            changelog.next_batch(),
            changelog.read(among=stale_ranges.select(_PART_KEYS)),
            changes,
        )

        trip_table = _open_trip_table(
            spark, folder, versions.select("id_range", *TRIP_COLUMNS).schema
        )
        high_watermark = checkpoint_table.read().agg(F.max("load")).first()[0] or 0
        for batch_id in batch_ids:
            batch_ranges = stale_ranges.filter(f"load = {batch_id}")
            as_of_batch = max(batch_id, high_watermark)
            current_trips = versions.filter(
                f"is_trip AND load <= {as_of_batch} AND (until <= {as_of_batch}) IS NOT TRUE"
            )
            stored_trips = trip_table.read(among=batch_ranges.select("id_range"))
            trip_table.replace(
                trip_table.next_batch(),
                stored_trips,
                current_trips.join(batch_ranges, "id_range", "left_semi"),
            )
            checkpoint_table.record(checkpoint_table.next_batch(), batch_ranges)
    return changelog.read().selectExpr(
        "load AS batch_no",
        "order_id",
        "change AS action",
        "from_dept",
        "to_dept",
        "duration",
    )


def read_trip_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current rows of the table that ``trip_table_upsert`` maintains in ``output_dir``."""
    folder = folders.join(output_dir, "trips")
    return (
        _open_trip_table(spark, folder, KeyedTable.schema_at(spark, folder))
        .read()
        .drop("id_range")
    )


def _open_trip_table(
    spark: SparkSession, folder: str, schema: StructType
) -> KeyedTable:
    return KeyedTable(
        spark, folder, schema, ["id_range", "order_id"], locate_by=["id_range"]
    )


def _id_range_sql(id_column: str) -> str:
    """Return a SQL expression for the lower bound of a request's id range."""
    return f"{id_column} - pmod({id_column}, {IDS_PER_RANGE}) AS id_range"


def _cumulative_range_checksums(enriched_events: DataFrame) -> DataFrame:
    """Compute each id range's cumulative count and checksum as of each batch with rows in it."""
    # The hash skips nulls, so add null flags to detect a value moving to an adjacent column.
    hash_inputs = [
        f"{name}, isnull({name})" for name in (*EXTRACT_COLUMNS, "from_dept", "to_dept")
    ]
    row_hash = f"xxhash64(load, {', '.join(hash_inputs)})"
    checksum = f"sum(CAST({row_hash} AS decimal(38, 0)))"
    batch_totals = aggregate(
        enriched_events, _PART_KEYS, events="count(*)", checksum=checksum
    )
    window = "OVER (PARTITION BY id_range ORDER BY load)"
    return batch_totals.selectExpr(
        *_PART_KEYS, *[f"sum({c}) {window} AS {c}" for c in ("events", "checksum")]
    )


def _versions(
    events: DataFrame, departments: DataFrame, settings: Settings
) -> DataFrame:
    """Return each request's versions, valid from ``load`` up to ``until``, with change flags."""
    outcomes = trips.assess_by_load(events, departments, settings, "load")
    trip_struct = f"IF(outcome = 'trip', struct({', '.join(TRIP_COLUMNS)}), NULL)"
    window = "OVER (PARTITION BY order_id ORDER BY load)"
    return outcomes.selectExpr(
        *TRIP_COLUMNS,
        _id_range_sql("order_id"),
        "load",
        "outcome = 'trip' AS is_trip",
        f"lead(load) {window} AS until",
        f"lag(outcome = 'trip', 1, false) {window} AS was_trip",
        f"NOT {trip_struct} <=> lag({trip_struct}) {window} AS is_changed",
    )


def _changes(versions: DataFrame) -> DataFrame:
    change_type = "CASE WHEN NOT is_trip THEN 'delete' WHEN was_trip THEN 'update' ELSE 'insert' END"
    value_exprs = [
        f"IF(is_trip, {c}, NULL) AS {c}" for c in ("from_dept", "to_dept", "duration")
    ]
    changed_df = versions.filter("is_changed")
    return changed_df.selectExpr(
        *_PART_KEYS, "order_id", f"{change_type} AS change", *value_exprs
    )
