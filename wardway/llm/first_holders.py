"""Find the first document containing each key and report it back to each block of documents.

There are several keys per line of text, too many to shuffle as individual rows. Each block
therefore deduplicates its keys locally and sends these candidates as one message per hash bucket,
and each bucket responds with one message per block. Even a hot key that occurs in a third of all
documents thus costs its bucket only one candidate per block.

Candidates (offers) and responses (answers) are NumPy records whose first field is the 64-bit
``key``. Records that identify a holder, i.e. a document containing the key, continue with its
``doc_id``, ``text_hash`` and ``position``, which define the sort order of holders.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from wardway.llm import frames
from wardway.llm.arrays import Ragged, differs_from_previous, mix64
from wardway.session import pickle_module_by_value, task_count

pickle_module_by_value(__name__)

KEY_DTYPE = [("key", "<u8")]
HOLDER_DTYPE = [("doc_id", "<i8"), ("text_hash", "<i8"), ("position", "<i4")]
MESSAGE_FIELDS = "block int, sender int, records binary"


@dataclass(frozen=True)
class Blocks:
    """Partitioning scheme: the number of document blocks (and key buckets) and of tasks."""

    count: int
    tasks: int

    @staticmethod
    def sized(
        spark: SparkSession, total_bytes: int | None, block_bytes: int
    ) -> "Blocks":
        """Plan blocks of up to about ``block_bytes``, capping tasks by the shuffle parallelism."""
        count = task_count(spark, total_bytes, block_bytes)
        return Blocks(
            count, min(count, task_count(spark, frames.shuffle_partitions(spark)))
        )

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group rows by ``block``, distributing the blocks evenly across tasks."""
        return df.repartitionById(self.tasks, col("block")).groupBy("block")

    def with_answers(
        self, df: DataFrame, responses: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        """Cogroup rows and response messages by block and apply ``func`` to each pair of tables."""
        cogrouped = self.grouped(df).cogroup(self.grouped(responses))
        return cogrouped.applyInArrow(
            lambda rows, messages: func(rows, messages), schema
        )

    def offers(self, sender: int, records: np.ndarray) -> pa.Table:
        """Hash-partition a block's records by key into one message per bucket."""
        return pack_messages(
            records, mix64(records["key"]) % np.uint64(self.count), sender
        )

    def answers(self, candidates: DataFrame, dtype: np.dtype) -> DataFrame:
        """For each key with multiple candidates, send the first to every block that submitted one.

        If the records identify holders, skip the block whose only candidate is that first record.
        """

        def resolve_bucket(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _resolve_first_holders(dtype, batches).to_batches()

        return self.grouped(candidates).applyInArrow(resolve_bucket, MESSAGE_FIELDS)


def select_candidates(records: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Return the first record per key, emitted twice if the key has multiple ``owners``."""
    order, starts = _argsort_by_key(records)
    owner_ids = owners[order]
    is_shared = np.minimum.reduceat(owner_ids, starts) < np.maximum.reduceat(
        owner_ids, starts
    )
    return records[np.repeat(order[starts], 1 + is_shared)]


def pack_messages(records: np.ndarray, dest_ids: np.ndarray, sender: int) -> pa.Table:
    """Serialize records into one ``MESSAGE_FIELDS`` row per destination."""
    order = np.argsort(dest_ids, kind="stable")
    starts = np.flatnonzero(differs_from_previous(dest_ids[order]))
    packed = Ragged(
        records[order].view(np.uint8), np.append(starts, len(order)) * records.itemsize
    )
    blocks = dest_ids[order[starts]].astype(np.int32)
    senders = np.full(len(starts), sender, "i4")
    return pa.table({"block": blocks, "sender": senders, "records": packed.to_binary()})


def unpack_messages(messages: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Deserialize messages into a single array of records."""
    return np.frombuffer(b"".join(messages["records"].to_pylist()), dtype)


def deduplicate_by_key(records: np.ndarray) -> np.ndarray:
    """Return the first record per key, in ascending key order."""
    return records[_first_indices(records)]


def _first_indices(records: np.ndarray) -> np.ndarray:
    order, starts = _argsort_by_key(records)
    return order[starts]


def _argsort_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort records by key, then holder, and each key's start offset."""
    sort_keys = [
        records[name] for name in records.dtype.names[: len(KEY_DTYPE + HOLDER_DTYPE)]
    ]
    order = np.lexsort(sort_keys[::-1]) if sort_keys[1:] else np.argsort(sort_keys[0])
    return order, np.flatnonzero(differs_from_previous(records["key"][order]))


def _resolve_first_holders(
    dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> pa.Table:
    """Build the response messages for one bucket.

    Only the keys, senders and each batch's first holders are buffered, to save memory on hot keys.
    """
    partials = []
    for batch in batches:
        records = unpack_messages(batch, dtype)
        counts = Ragged.from_binary(batch["records"]).sizes // dtype.itemsize
        senders = np.repeat(batch["sender"].to_numpy(), counts)
        first_idx = _first_indices(records)
        partials.append(
            (records["key"].copy(), senders, records[first_idx], senders[first_idx])
        )
    keys, senders, holders, holder_blocks = map(np.concatenate, zip(*partials))
    _, key_idx, key_counts = np.unique(keys, return_inverse=True, return_counts=True)
    first_idx = _first_indices(holders)[key_idx]
    is_group_start = differs_from_previous(keys) | differs_from_previous(senders)
    needs_response = is_group_start & (key_counts[key_idx] > 1)
    if "doc_id" in dtype.names:
        is_group_end = np.roll(is_group_start, -1)
        needs_response &= ~(is_group_end & (senders == holder_blocks[first_idx]))
    return pack_messages(holders[first_idx[needs_response]], senders[needs_response], 0)
