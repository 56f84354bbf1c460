"""Streaming ingestion of the event feed."""

from pyspark.sql import DataFrame, SparkSession

from wardway import folders
from wardway.operators.events import REQUEST
from wardway.schemas import EVENT_COLUMNS
from wardway.sources import sinks
from wardway.sources.incremental import DistinctTable
from wardway.sources.tables import Inputs
from wardway.streaming.feed import MicroBatchConfig, run_foreach_batch, read_events


def stream_event_ingest(
    spark: SparkSession,
    inputs: Inputs | str,
    output_dir: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Ingest the event feed into a deduplicated table and return that table."""
    stream_dir = folders.join(
        sinks.resolve_output_dir(spark, output_dir), "event_ingest"
    )
    events = read_events(spark, inputs, pace).select(EVENT_COLUMNS)
    events_table = DistinctTable(
        spark, folders.join(stream_dir, "events"), events.schema, [REQUEST]
    )
    run_foreach_batch(
        events,
        stream_dir,
        pace,
        lambda batch_df, batch_id: events_table.add(batch_id, batch_df),
    )
    return events_table.read()
