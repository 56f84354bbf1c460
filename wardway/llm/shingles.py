"""Word shingling, and a prefix filter for documents that cannot have a near-duplicate."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from wardway.llm import frames
from wardway.llm.arrays import (
    Ragged,
    RollingHash,
    differs_from_previous,
    mix64,
    ragged_arange,
)
from wardway.llm.texts import split_on_whitespace, append_newlines, text_blocks
from wardway.session import pickle_module_by_value, task_count

pickle_module_by_value(__name__)

# Input text per column block of the document-shingle matrix, or about two million entries.
TEXT_BYTES_PER_COLUMN_BLOCK = 32 << 20

_ENTRIES_PER_FLUSH = 1 << 20

# Each packed record holds entries for one block. When shuffling by shingle (column blocks), a value
# is a shingle key; when shuffling back by document (row blocks), it counts unshared shingles.
_PACKED_ENTRY_FIELDS = "block int, values binary, owners binary, sizes binary"
_ENTRY_TYPES = {"values": np.uint32, "owners": np.int64, "sizes": np.int32}

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Similarity settings: shingle length in ``words`` and an inclusive Jaccard ``threshold``."""

    words: int = 5
    threshold: float = 0.75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that every bound is exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def least_overlap(self, size: str) -> str:
        """Return SQL for a similar set's minimum overlap, which is also its minimum size."""
        numer, denom = self.ratio
        return f"(({size}) * {numer} + {denom - 1}) div {denom}"

    def least_overlap_with_larger(self, size: str) -> str:
        """Return SQL for the minimum overlap with a similar set of equal or greater size."""
        numer, denom = self.ratio
        return f"(({size}) * {2 * numer} + {numer + denom - 1}) div {numer + denom}"


def shingle_sets(block: pa.Array, shingle_size: int) -> Ragged:
    """Return the distinct shingles of each text as 64-bit hashes in ascending order.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_size``
    words produces one shingle, and a text with no words produces none.
    """
    data = Ragged.from_binary(append_newlines(block))
    hashes = split_on_whitespace(data, lower_ascii=True).hashes
    counts = np.where(
        hashes.sizes > 0, np.maximum(hashes.sizes - shingle_size + 1, 1), 0
    )
    starts = ragged_arange(hashes.bounds[:-1], counts)
    ends = starts.values + np.repeat(np.minimum(hashes.sizes, shingle_size), counts)
    shingles = mix64(RollingHash(hashes.values).spans(starts.values, ends))
    return Ragged(shingles, starts.bounds).tally()[0]


def prefilter_unique_docs(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Flag provably unique documents, returning ``is_alone`` per ID and, if true, the set ``size``.

    A set of size n shares at least m = ceil(threshold * n) shingles with any similar set. Its
    prefix of n - m + k(n) shingles in hash order therefore contains the first k(n) shared ones,
    where k(n) = ceil(n / 6). The other set has at least m shingles, so its prefix contains the
    first k(m) shared ones. A set is thus unique if more than n - m + k(n) - k(m) of its prefix
    shingles appear in no other prefix.

    Only prefix entries are shuffled, packed into records by column block. A shingle is sent once
    per record, however many documents contain it. Its key within the block is truncated to 32 bits;
    collisions can only make a shingle look shared. Null or duplicate IDs are never flagged unique.
    """
    texts = docs.select(frames.document_id(), frames.sanitized_text().alias("text"))
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0]
    num_blocks = task_count(spark, text_bytes, TEXT_BYTES_PER_COLUMN_BLOCK)
    # A large corpus has too many blocks for one shuffle partition each, so partitions hold several.
    num_partitions = min(
        num_blocks, task_count(spark, frames.shuffle_partitions(spark))
    )

    def group_by_block(parcels: DataFrame) -> GroupedData:
        return parcels.repartitionById(num_partitions, col("block")).groupBy("block")

    def count_block_unshared(
        parcels: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _count_unshared(parcels, num_blocks)

    prefix_entries = frames.map_batches(
        texts,
        partial(_emit_shingle_entries, similarity, num_blocks),
        _PACKED_ENTRY_FIELDS,
    )
    partial_counts = group_by_block(prefix_entries).applyInArrow(
        count_block_unshared, _PACKED_ENTRY_FIELDS
    )
    unshared_counts = group_by_block(partial_counts).applyInArrow(
        _sum_unshared_counts, "doc_id long, size long, unshared long"
    )
    doc_stats = (
        docs.select(frames.document_id(), lit(1).alias("rows"))
        .unionByName(unshared_counts, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("size").alias("size"),
            *[F.sum(c).alias(c) for c in ("rows", "unshared")],
        )
    )
    min_overlap = similarity.least_overlap("size")
    max_unshared = (
        f"size - {min_overlap} + (size + 5) div 6 - ({min_overlap} + 5) div 6"
    )
    is_unique = (
        f"(doc_id IS NOT NULL AND rows = 1 AND unshared > {max_unshared}) IS TRUE"
    )
    return doc_stats.selectExpr("doc_id", "size", f"{is_unique} AS is_alone")


def _emit_shingle_entries(
    similarity: Similarity, blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    numer, denom = similarity.ratio
    buffer, count = [], 0
    for batch in batches:
        doc_ids = batch["doc_id"].fill_null(0).to_numpy()
        has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        for block in text_blocks(batch["text"]):
            sets = shingle_sets(batch["text"][block], similarity.words)
            sizes = sets.sizes
            prefix_sizes = np.minimum(
                sizes + sizes * -numer // denom + (sizes + 5) // 6, sizes
            )
            hashes = sets.values[ragged_arange(sets.bounds[:-1], prefix_sizes).values]
            masked_sizes = (sizes * has_id[block]).astype(np.int32)
            buffer.append(
                (
                    hashes,
                    np.repeat(doc_ids[block], prefix_sizes),
                    np.repeat(masked_sizes, prefix_sizes),
                )
            )
            count += len(hashes)
            if count >= _ENTRIES_PER_FLUSH:
                yield _partition_by_hash(buffer, blocks)
                buffer, count = [], 0
    if count:
        yield _partition_by_hash(buffer, blocks)


def _partition_by_hash(entries: list[Entries], blocks: int) -> pa.RecordBatch:
    hashes, doc_ids, sizes = _deduplicate_by_key(entries)
    return _pack_entries((hashes, doc_ids, sizes), hashes >> np.uint64(32), blocks)


def _count_unshared(
    parcels: Iterator[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Count the prefix shingles unique to each document within one column block."""
    _, doc_ids, sizes = _merge_packed_entries(parcels, _deduplicate_by_key)
    doc_ids = doc_ids[sizes > 0]
    sizes = sizes[sizes > 0]
    counts, doc_ids, sizes = _sum_by_owner(
        [(np.ones(len(doc_ids), np.uint32), doc_ids, sizes)]
    )
    yield _pack_entries(
        (counts, doc_ids, sizes), mix64(doc_ids.view(np.uint64)), blocks
    )


def _sum_unshared_counts(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, doc_ids, sizes = (
        arr.astype(np.int64) for arr in _merge_packed_entries(parcels, _sum_by_owner)
    )
    yield pa.record_batch({"doc_id": doc_ids, "size": sizes, "unshared": counts})


def _deduplicate_by_key(entries: list[Entries]) -> Entries:
    """Deduplicate entries by key, preserving input order. Shared keys are marked with size 0."""
    keys, doc_ids, sizes = map(np.concatenate, zip(*entries))
    order = np.argsort(keys)
    is_group_start = differs_from_previous(keys[order])
    sizes[order[:-1][~is_group_start[1:]]] = 0
    keep_mask = np.ones(len(keys), bool)
    keep_mask[order[~is_group_start]] = False
    return keys[keep_mask], doc_ids[keep_mask], sizes[keep_mask]


def _sum_by_owner(entries: list[Entries]) -> Entries:
    counts, doc_ids, sizes = map(np.concatenate, zip(*entries))
    order = np.argsort(doc_ids)
    starts = np.flatnonzero(differs_from_previous(doc_ids[order]))
    return (
        np.add.reduceat(counts[order], starts),
        doc_ids[order[starts]],
        sizes[order[starts]],
    )


def _pack_entries(
    entries: Entries, partition_keys: np.ndarray, blocks: int
) -> pa.RecordBatch:
    """Partition entries by ``partition_keys % blocks`` and pack each block into one record."""
    block_ids = (partition_keys % np.uint64(blocks)).astype(np.min_scalar_type(blocks))
    # A stable sort keeps each document's entries contiguous, which improves compression.
    order = np.argsort(block_ids, kind="stable")
    starts = np.flatnonzero(differs_from_previous(block_ids[order]))
    packed = {
        name: Ragged(
            values[order].astype(dtype), np.append(starts, len(order))
        ).to_binary()
        for (name, dtype), values in zip(_ENTRY_TYPES.items(), entries)
    }
    return pa.record_batch(
        {"block": block_ids[order[starts]].astype(np.int32), **packed}
    )


def _merge_packed_entries(
    parcels: Iterator[pa.RecordBatch], combine: Callable[[list[Entries]], Entries]
) -> Entries:
    """Merge a block's packed records incrementally, so hot keys do not accumulate in memory."""
    buffer = []
    count = 0
    limit = 4 * _ENTRIES_PER_FLUSH
    for batch in parcels:
        columns = _ENTRY_TYPES.items()
        buffer.append(
            [Ragged.from_binary(batch[name], dtype).values for name, dtype in columns]
        )
        count += len(buffer[-1][0])
        if count > limit:
            buffer = [combine(buffer)]
            count = len(buffer[0][0])
            limit = max(limit, 2 * count)
    return combine(buffer)
