"""Incremental Parquet tables with atomic, idempotent batch writes.

Each batch writes one new folder and modifies no other. Readers see only committed folders, and a
batch that is already committed is skipped, so an interrupted job can safely be rerun. Write volume
scales with the batch size rather than the table size. So does read volume: each batch stores
min/max statistics for its ids or times, and a lookup scans only the batches whose range contains
one of its keys.

Concurrent writers are not supported. An instance sees the batches committed before it was created,
plus its own writes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from wardway import folders
from wardway.operators.relational import (
    aggregate,
    distinct_rows,
    lookup_join,
    semi_join,
)
from wardway.schemas import to_nullable_struct
from wardway.session import materialize
from wardway.sources import extents, sinks

BATCHES_PER_SNAPSHOT = 24


class _BatchFolders:
    """Numbered Parquet folders under one root, each with min/max statistics for ``spans``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        spans: extents.Spans,
    ):
        self.spark = spark
        self.root = root
        self.schema = to_nullable_struct(schema)
        folder_names = folders.list_completed_subfolders(spark, root)
        self._numbers = sorted(
            int(name.removeprefix("batch-")) for name in folder_names
        )
        self._spans = spans
        self._extents: dict[int, extents.Extent] = {}

    def finished(self, before: int | None = None) -> list[int]:
        return [batch for batch in self._numbers if before is None or batch < before]

    def needs(self, batch: int) -> bool:
        committed = self.finished()
        if batch not in committed and committed and batch < committed[-1]:
            raise ValueError(
                f"{self.root} holds batch {committed[-1]}, so {batch} comes too late"
            )
        return batch not in committed

    def write(self, batch: int, df: DataFrame) -> None:
        sinks.overwrite_writer(df.selectExpr(*self.schema.names)).parquet(
            self._folder(batch)
        )
        self._numbers.append(batch)
        if self._spans:
            self._extent(batch)

    def holding(self, keys_df: DataFrame, batches: Sequence[int]) -> Sequence[int]:
        """Prune ``batches`` to those that may contain a key from the materialized ``keys_df``."""
        pruning_columns = [name for name in self._spans if name in keys_df.columns]
        if not pruning_columns or not batches:
            return batches
        return extents.find_overlapping_extents(
            keys_df.select(pruning_columns),
            {batch: self._extent(batch) for batch in batches},
        )

    def read(self, batches: Sequence[int]) -> DataFrame:
        if not batches:
            return self.spark.range(0).limit(0).select().to(self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, batches))

    def size(self, batches: Sequence[int]) -> int:
        return sum(
            folders.size_in_bytes(self.spark, self._folder(batch)) for batch in batches
        )

    def _extent(self, batch: int) -> extents.Extent:
        """Return a batch's min/max statistics, computing and persisting them if missing."""
        if batch not in self._extents:
            extent_path = folders.join(self._folder(batch), "_extent.json")
            extent = folders.read_json(self.spark, extent_path)
            if extent is None:
                extent = extents.compute_extent(self.read([batch]), self._spans)
                folders.write_json_atomic(self.spark, extent_path, extent)
            self._extents[batch] = extent
        return self._extents[batch]

    def _folder(self, batch: int) -> str:
        return folders.join(self.root, f"batch-{batch:08d}")


class DistinctTable:
    """An append-only table that deduplicates rows, no matter how late a duplicate arrives.

    New rows are deduplicated against the table itself, which avoids unbounded streaming state.
    Lookups use the ``locate_by`` columns, which should increase over time (e.g. request ids or
    dates) so that old batches can be skipped. This affects only performance, not correctness.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        locate_by: Sequence[str],
    ):
        spans = extents.column_spans(to_nullable_struct(schema), locate_by)
        self._batches = _BatchFolders(spark, folder, schema, spans)
        self._locate_by = list(locate_by)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those from batches earlier than ``before``."""
        return self._batches.read(self._batches.finished(before))

    def matching(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Semi-join earlier batches with the materialized ``keys_df`` on all of its columns."""
        batches = self._batches.holding(keys_df, self._batches.finished(before))
        df = self._batches.read(batches)
        return semi_join(df, keys_df) if batches else df

    def add(self, batch: int, df: DataFrame) -> DataFrame:
        """Append and return the rows that are not already in the table. Scans the input twice."""
        if self._batches.needs(batch):
            df = distinct_rows(df, self._locate_by)
            if self._batches.finished():
                df = materialize(df)
                existing_df = self.matching(df.select(self._locate_by), batch)
                df = lookup_join(df, existing_df, how="left_anti")
            self._batches.write(batch, df.sortWithinPartitions(self._locate_by))
        return self._batches.read([batch])


class KeyedTable:
    """A table with one row per non-null key, stored as a changelog.

    Reads resolve each key to its latest change. To limit read cost, the table is compacted into a
    full snapshot once the changes since the last snapshot have reached its size. Lookups prune
    batches using the key columns in ``locate_by`` and any additional ``spans``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        snapshot_every: int = BATCHES_PER_SNAPSHOT,
        locate_by: Sequence[str] = (),
        spans: extents.Spans | None = None,
    ):
        schema = to_nullable_struct(schema)
        self.key = list(key)
        self._columns = schema.names
        self._values = [name for name in schema.names if name not in key]
        self._snapshot_every = snapshot_every
        log_schema = (
            StructType(list(schema)).add("batch_no", "integer").add("action", "string")
        )
        spans = {**extents.column_spans(schema, locate_by), **(spans or {})}
        self._changes = _BatchFolders(
            spark, folders.join(folder, "changes"), log_schema, spans
        )
        self._snapshots = _BatchFolders(
            spark, folders.join(folder, "snapshots"), log_schema, {}
        )

    @staticmethod
    def schema_at(spark: SparkSession, folder: str) -> StructType:
        """Return the schema of the table in ``folder``, which must have a committed batch."""
        changes_path = folders.join(folder, "changes")
        committed = folders.list_completed_subfolders(spark, changes_path)
        if not committed:
            raise LookupError(f"{folder} holds no finished batch")
        changes_df = spark.read.parquet(folders.join(changes_path, committed[0]))
        return changes_df.drop("batch_no", "action").schema

    def next_batch(self) -> int:
        """Return the next batch id, for callers that do not track their own."""
        return 1 + max(self._changes.finished(), default=0)

    def needs(self, batch: int) -> bool:
        """Return whether the batch has yet to be committed."""
        return self._changes.needs(batch)

    def changes(self) -> DataFrame:
        """Return the full changelog with ``batch_no`` and ``action``. Deletes have null values."""
        return self._changes.read(self._changes.finished())

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state, or the state before a batch. ``among`` filters by key columns."""
        df, num_parts = self._versions(before, among)
        if among is not None and num_parts:
            df = semi_join(df, among)
        if num_parts > 1:
            latest_sql = f"max_by(struct(action, {', '.join(self._values)}), batch_no)"
            df = aggregate(df, self.key, newest=latest_sql).selectExpr(
                *self.key, "newest.*"
            )
        return df.filter("action != 'delete'").selectExpr(*self._columns)

    def versions_near(self, values_df: DataFrame, before: int) -> DataFrame:
        """Return a superset of the current rows whose spans overlap the materialized ``values_df``.

        Some rows may since have been updated or deleted. Use ``read`` on their keys to check.
        """
        df, _ = self._versions(before, values_df)
        return df.filter("action != 'delete'").selectExpr(*self._columns)

    def upsert(self, batch: int, df: DataFrame) -> None:
        """Upsert ``df`` by key without reading the existing rows."""
        self._commit(batch, df.withColumn("action", lit("upsert")))

    def replace(self, batch: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the existing rows ``old_df`` with ``new_df``, writing only the differences."""
        self.record(batch, diff_by_key(old_df, new_df, self.key))

    def record(self, batch: int, diff_df: DataFrame) -> None:
        """Commit the inserts, updates and deletes from a ``diff_by_key`` result."""
        changes_df = diff_df.filter("action != 'keep'")
        self._commit(batch, changes_df.select(*self.key, "new.*", "action"))

    def _commit(self, batch: int, changes_df: DataFrame) -> None:
        if not self.needs(batch):
            return
        self._changes.write(batch, changes_df.withColumn("batch_no", lit(batch)))
        snapshot, delta_batches = self._parts()
        is_snapshot_due = len(delta_batches) % self._snapshot_every == 0
        if is_snapshot_due and self._changes.size(
            delta_batches
        ) >= self._snapshots.size(snapshot):
            metadata = {"batch_no": lit(batch), "action": lit("keep")}
            self._snapshots.write(
                batch, self.read().withColumns(metadata).orderBy(self.key)
            )

    def _versions(
        self, before: int | None, keys_df: DataFrame | None
    ) -> tuple[DataFrame, int]:
        """Return the rows of the snapshot and the deltas left after pruning, and the part count."""
        snapshot, delta_batches = self._parts(before)
        if keys_df is not None:
            delta_batches = self._changes.holding(keys_df, delta_batches)
        df = self._changes.read(delta_batches)
        if snapshot:
            df = df.union(self._snapshots.read(snapshot))
        return df, len(snapshot) + len(delta_batches)

    def _parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the batch ids of the latest snapshot, if any, and of the deltas after it."""
        snapshot = self._snapshots.finished(before)[-1:]
        batches = self._changes.finished(before)
        return snapshot, [
            batch for batch in batches if not snapshot or batch > snapshot[0]
        ]


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key with ``old`` and ``new`` value structs and the change type as ``action``."""
    values_sql = (
        f"struct({', '.join(name for name in old_df.columns if name not in key)})"
    )
    action_sql = """CASE
        WHEN old IS NULL THEN 'insert'
        WHEN new IS NULL THEN 'delete'
        WHEN old = new THEN 'keep'
        ELSE 'update'
    END"""
    return (
        old_df.selectExpr(*key, f"{values_sql} AS old")
        .join(new_df.selectExpr(*key, f"{values_sql} AS new"), list(key), "full")
        .selectExpr("*", f"{action_sql} AS action")
    )
