"""Streams that build trips incrementally as events arrive.

They run the same aggregation as the batch job. Its state holds the latest event for each status, so
it stays at one row per request regardless of how many events arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardway import folders
from wardway.operators import pairs, trips
from wardway.operators.events import select_period
from wardway.operators.pairs import PAIR_KEYS
from wardway.plans.loading import Loader
from wardway.session import materialize
from wardway.settings import BY_ID, Settings
from wardway.sources import sinks
from wardway.sources.incremental import KeyedTable
from wardway.sources.tables import Inputs
from wardway.streaming.feed import MicroBatchConfig, run_foreach_batch, read_events

_KEY_COLUMNS = ["order_id"]
_TOTALS_SCHEMA = "from_dept bigint, to_dept bigint, trips bigint, total_seconds bigint, avg_time double"


def stream_trips(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain a table of trips, updating or deleting those affected by later events."""
    stream_dir = folders.join(sinks.resolve_output_dir(spark, output_dir), "live_trips")
    sinks.claim_output_dir(spark, stream_dir, settings.trip_rules())
    columns = [
        "order_id",
        "transporter_id",
        *PAIR_KEYS,
        "acknowledged_at",
        "completed_at",
        "duration",
    ]
    requests = _read_assessed_requests(spark, inputs, settings, pace).select(
        *columns, "outcome"
    )
    schema = requests.select(columns).schema
    trips_table = KeyedTable(
        spark,
        folders.join(stream_dir, "trips"),
        schema,
        _KEY_COLUMNS,
        locate_by=_KEY_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        trips_table.replace(
            batch, *_get_previous_and_current_trips(trips_table, batch_df, batch)
        )

    run_foreach_batch(requests, stream_dir, pace, process_batch)
    return trips_table.read()


def stream_pair_stats(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain the trip count and mean duration in minutes for each department pair.

    Each micro-batch subtracts its requests' previous contributions and adds their current ones. The
    totals are integers, so repeated corrections cause no floating-point drift.
    """
    stream_dir = folders.join(
        sinks.resolve_output_dir(spark, output_dir), "live_pair_stats"
    )
    sinks.claim_output_dir(spark, stream_dir, settings.trip_rules())
    columns = ["order_id", *PAIR_KEYS, "duration_seconds"]
    requests = _read_assessed_requests(spark, inputs, settings, pace).select(
        *columns, "outcome"
    )
    schema = requests.select(columns).schema
    trips_table = KeyedTable(
        spark,
        folders.join(stream_dir, "counted_trips"),
        schema,
        _KEY_COLUMNS,
        locate_by=_KEY_COLUMNS,
    )
    totals_table = KeyedTable(
        spark, folders.join(stream_dir, "pair_stats"), _TOTALS_SCHEMA, PAIR_KEYS
    )

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        previous_trips, current_trips = _get_previous_and_current_trips(
            trips_table, batch_df, batch
        )
        retractions = previous_trips.selectExpr(
            *PAIR_KEYS, "-1 AS trips", "-duration_seconds AS total_seconds"
        )
        additions = current_trips.selectExpr(
            *PAIR_KEYS, "1 AS trips", "duration_seconds AS total_seconds"
        )
        deltas = materialize(pairs.merge_totals(additions.union(retractions)))
        previous_totals = totals_table.read(
            before=batch, among=deltas.select(PAIR_KEYS)
        )
        updated_totals = pairs.merge_totals(previous_totals.unionByName(deltas)).filter(
            "trips > 0"
        )
        totals_table.replace(batch, previous_totals, updated_totals)
        trips_table.replace(batch, previous_trips, current_trips)

    run_foreach_batch(requests, stream_dir, pace, process_batch)
    supported_expr = f"{pairs.is_supported_sql(settings)} AS supported"
    return totals_table.read().selectExpr(
        *PAIR_KEYS, "trips", "avg_time", supported_expr
    )


def _read_assessed_requests(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings,
    pace: MicroBatchConfig,
) -> DataFrame:
    events = select_period(read_events(spark, inputs, pace), settings)
    departments = Loader(spark, inputs, settings).department_by_id()
    return trips.assess_requests(events, departments, settings)


def _get_previous_and_current_trips(
    trips_table: KeyedTable, changed_requests: DataFrame, batch: int
) -> tuple[DataFrame, DataFrame]:
    """Return the trips for the changed requests before and after this micro-batch."""
    changed_requests = materialize(changed_requests)
    previous_trips = trips_table.read(
        before=batch, among=changed_requests.select("order_id")
    )
    return previous_trips, changed_requests.filter(col("outcome") == "trip").drop(
        "outcome"
    )
