"""Skew-aware aggregation of wide rows with bounded task sizes.

Spark sizes tasks by compressed bytes, and an event log row is about 20 times larger in memory than
on disk. An aggregation over full rows therefore sorts or hashes gigabytes in each scan task and
spills. This module counts the rows first and repartitions them by key into enough tasks. Rows with
the same key are very similar, so the shuffle also compresses well.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardway.session import task_count

# About 130 MB of the event log in memory.
ROWS_PER_TASK = 250_000
# A hash bucket is hot if it exceeds twice the mean bucket size by more than this many rows.
CROWD_ROWS = 10_000

_BUCKETS_PER_PARTITION = 16


@dataclass(frozen=True)
class Census:
    """A table's row count and its hot keys, which have too many rows for a single task.

    Attributes:
        size: The number of rows.
        crowded: SQL predicate matching all hot keys and any other keys in the same hash buckets, or
            None if there are no hot keys.
    """

    size: int
    crowded: str | None

    @classmethod
    def take(cls, rows: DataFrame, keys: Sequence[str]) -> "Census":
        """Count rows and detect skew with a key hash histogram sized by the shuffle partitions."""
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = _BUCKETS_PER_PARTITION * num_partitions
        bucket_sql = f"pmod(xxhash64({', '.join(keys)}), {num_buckets})"
        ids, counts = (
            col.to_numpy() for col in rows.groupBy(expr(bucket_sql)).count().toArrow()
        )
        hot_ids = ", ".join(
            map(str, ids[counts > 2 * counts.sum() / num_buckets + CROWD_ROWS])
        )
        return cls(
            int(counts.sum()), f"{bucket_sql} IN ({hot_ids})" if hot_ids else None
        )

    @property
    def fits_one_task(self) -> bool:
        """Whether the total row count is within the per-task limit."""
        return self.size <= ROWS_PER_TASK

    def deal(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by ``keys`` if needed to bound task size.

        A subsequent aggregation on the same keys needs no second shuffle.
        """
        if self.fits_one_task:
            return rows
        return rows.repartition(
            task_count(rows.sparkSession, self.size, ROWS_PER_TASK), *keys
        )


def reduce_by(
    rows: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    sizing_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``reduce_fn``, which must group by at least ``keys``, with bounded task sizes.

    Hot keys are not repartitioned, so Spark aggregates them map-side before the shuffle. The same
    applies to streaming input, which cannot be counted. If given, ``sizing_df`` is counted instead
    of ``rows``; it should be cheaper to read and have at least as many rows per key.
    """
    if rows.isStreaming:
        return reduce_fn(rows)
    key_stats = Census.take(rows if sizing_df is None else sizing_df, keys)
    if key_stats.fits_one_task or not key_stats.crowded:
        return reduce_fn(key_stats.deal(rows, keys))
    non_skewed = key_stats.deal(rows.filter(f"NOT ({key_stats.crowded})"), keys)
    return reduce_fn(non_skewed).union(reduce_fn(rows.filter(key_stats.crowded)))
