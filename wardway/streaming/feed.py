"""Helpers for reading the event log as a stream and processing it with ``foreachBatch``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardway import folders
from wardway.session import scratch_scope
from wardway.sources.tables import Inputs, resolve_source, read_table

# Use RocksDB because state is kept for every request ever seen and would outgrow the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class MicroBatchConfig:
    """Micro-batch size and trigger settings for a file stream.

    Attributes:
        files_per_batch: Maximum files per micro-batch, which bounds the work while catching up.
        interval: Processing-time trigger interval, such as '10 minutes'. If set, the job runs until
            it is stopped. Otherwise it processes the available files and returns.
    """

    files_per_batch: int = 2000
    interval: str | None = None


def read_events(
    spark: SparkSession, inputs: Inputs | str, batch_config: MicroBatchConfig
) -> DataFrame:
    """Stream the Parquet event log with its declared schema, failing if a column is missing."""
    table_name = "transport_events"
    path = resolve_source(inputs, table_name)
    if not isinstance(path, str):
        raise TypeError(f"a stream needs {table_name} as Parquet files")
    schema = read_table(spark, inputs, table_name).schema
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so convert a single file's path to a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", batch_config.files_per_batch
    )
    # By default Spark ignores a file that is over a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def run_foreach_batch(
    stream_df: DataFrame,
    stream_dir: str,
    batch_config: MicroBatchConfig,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    Progress is checkpointed in ``stream_dir/checkpoint``. On restart, an unfinished batch is
    replayed with the same ID and rows, so ``process_batch`` must be idempotent. If the stream
    aggregates, ``process_batch`` must read its rows exactly once, as doing so commits the state.
    """
    spark = stream_df.sparkSession

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": batch_config.interval}
        if batch_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", folders.join(stream_dir, "checkpoint"))
        .trigger(**trigger)
    )
    with _with_default_conf(spark, _ROCKSDB_STATE_STORE_CONF):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys; a query keeps the config it starts with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
