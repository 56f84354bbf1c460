"""Substring deduplication: remove passages that also occur anywhere in an earlier document.

A seed-and-extend search finds every repeat of at least the minimum length:

1. Join documents on their winnowed anchors. Most anchors have no match and are filtered out.
2. Pair each remaining seed with the first document containing its anchor, and extend the match in
   both directions by comparing words. Comparing only against the first occurrence keeps the number
   of matches linear rather than quadratic in the number of documents sharing a passage.
3. If a match does not cover a window around its seed, another document may still contain that
   window. These few unresolved windows are used as seeds in a final join.
4. Merge matches of at least the minimum length into maximal repeats.

The texts are shuffled once into blocks of bounded size, and steps 1 and 2 reuse that shuffle.
Phrases are compared by 64-bit hashes, and individual words during extension by 32-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from wardway.llm import frames
from wardway.llm.arrays import (
    HashLookup,
    Ragged,
    span_mask,
    differs_from_previous,
    find,
    merge_spans,
)
from wardway.llm.first_holders import (
    HOLDER_DTYPE,
    KEY_DTYPE,
    MESSAGE_FIELDS,
    Blocks,
    deduplicate_by_key,
    select_candidates,
    unpack_messages,
)
from wardway.llm.texts import (
    split_on_whitespace,
    append_newlines,
    text_blocks,
    remove_words,
)
from wardway.llm.winnowing import Seeds, WinnowingConfig
from wardway.session import materialize, scratch_scope, pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_BYTES = 12 << 20

_MAX_ID = 2**63 - 1
_ANCHOR = np.dtype(KEY_DTYPE)
_WINDOW = np.dtype(KEY_DTYPE + HOLDER_DTYPE)
_MATCH_DTYPE = np.dtype([*HOLDER_DTYPE, ("end", "<i4"), ("source_id", "<i8")])
_EXTENDED_FIELDS = "block int, matches binary, records binary"
_REPEAT_FIELDS = "doc_id long, text_hash long, repeats array<struct<start:int, end:int, source_id:long>>"
# Use small Parquet read batches because each stored row packs the results of many documents.
_SPARK_CONF = frames.SHUFFLE_CLEANUP_CONF | {
    "spark.sql.parquet.columnarReaderBatchSize": "16"
}


def remove_repeated_passages(
    docs: DataFrame, winnowing: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Find repeated passages with ``find_repeats`` and remove them with ``cut_repeats``."""
    return cut_repeats(docs, find_repeats(docs, winnowing))


def find_repeats(
    docs: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the ``repeats`` for each (``doc_id``, ``text_hash``) that has at least one.

    Words are split on ASCII whitespace and compared without normalization. A word is repeated if it
    is in a window of ``min_words`` consecutive words that also occurs in a document with a smaller
    id. Matches within the same text or id therefore do not count, and a null id is treated as the
    largest possible id. Null, empty and short texts have no repeats. ``block_bytes`` sets how much
    text a task holds in memory, unless a single text is larger, and does not affect the result.

    A repeat is a maximal span of overlapping repeated windows. ``start`` (inclusive) and ``end``
    (exclusive) are word offsets, and ``source_id`` is the smallest id with any of those windows.
    """
    spark = docs.sparkSession
    blocks = Blocks.sized(
        spark, docs.agg(F.sum(octet_length("text"))).first()[0], block_bytes
    )
    finder = _RepeatFinder(winnowing, blocks)
    keyed_docs = docs.select(
        *frames.document_key(), frames.sanitized_text().alias("text")
    ).withColumns(
        {
            "doc_id": coalesce("doc_id", lit(_MAX_ID)),
            "block": pmod(xxhash64(*frames.DOCUMENT_KEY), lit(blocks.count)).cast(
                "int"
            ),
        }
    )
    with frames.configured(spark, _SPARK_CONF), scratch_scope(spark) as keep:
        anchors = blocks.grouped(keyed_docs).applyInArrow(
            lambda group: finder.anchors(group), MESSAGE_FIELDS
        )
        shared_anchors = blocks.answers(anchors, _ANCHOR)
        seeds = blocks.with_answers(
            keyed_docs, shared_anchors, finder.seeds, MESSAGE_FIELDS
        )
        source_seeds = blocks.answers(seeds, finder.seed)
        extended = materialize(
            blocks.with_answers(
                keyed_docs, source_seeds, finder.extend, _EXTENDED_FIELDS
            )
        )

        unresolved = blocks.grouped(extended.drop("matches"))
        windows = unresolved.applyInArrow(
            lambda group: finder.windows(group), MESSAGE_FIELDS
        )
        source_windows = blocks.answers(windows, _WINDOW)
        repeats = blocks.with_answers(
            extended, source_windows, finder.chain, _REPEAT_FIELDS
        )
        doc_ids = expr(
            f"explode(IF(doc_id = {_MAX_ID}, array(doc_id, NULL), array(doc_id)))"
        )
        return keep(repeats.withColumn("doc_id", doc_ids))


def cut_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the repeats from ``text``, and add ``n_words`` (before removal) and ``n_removed``.

    Words are removed with their trailing whitespace; all other text is preserved. A null text
    becomes an empty string. Duplicate rows get identical results.
    """
    repeats_col = frames.unused_name("repeats")
    joined = frames.join_on_document_key(
        docs, repeats.withColumnRenamed("repeats", repeats_col)
    )
    source = struct(
        frames.sanitized_text().alias("text"), col(repeats_col).alias("repeats")
    )
    schema = "text string, n_words long, n_removed long"
    return frames.annotate(joined, _cut_block, schema, source=source).drop(repeats_col)


@dataclass(frozen=True)
class _RepeatFinder:
    """Processing steps that run on each block of documents between the joins."""

    winnowing: WinnowingConfig
    blocks: Blocks

    @property
    def seed(self) -> np.dtype:
        """The record dtype for a seed and its flanking words."""
        return np.dtype(
            [*KEY_DTYPE, *HOLDER_DTYPE, ("flanks", "<u4", (2, self.winnowing.reach))]
        )

    def anchors(self, docs: pa.Table) -> pa.Table:
        """Emit only the anchor hashes, to find those shared by multiple documents."""
        anchors, doc_ids = [], []
        for batch, seeds in self._parts(docs):
            anchors.append(seeds.anchors.view(_ANCHOR))
            doc_ids.append(
                np.repeat(
                    batch["doc_id"].to_numpy(), seeds.words.at(seeds.places).sizes
                )
            )
        return self._offers(docs, np.concatenate(anchors), np.concatenate(doc_ids))

    def seeds(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Emit the seeds of the shared anchors with their flanking words.

        Every later seed must be paired with the first occurrence, even within the same document.
        """
        shared_anchors = HashLookup(np.sort(unpack_messages(responses, _ANCHOR)["key"]))
        chunks = []
        for batch, seeds in self._parts(docs):
            seed_indices, _ = shared_anchors.find(seeds.anchors)
            records = _build_records(
                self.seed, batch, seeds, seeds.places[seed_indices]
            )
            records["key"] = seeds.anchors[seed_indices]
            records["flanks"] = seeds.flanks(seeds.places[seed_indices])
            chunks.append(records)
        records = np.concatenate(chunks)
        return self._offers(docs, records, np.arange(len(records)))

    def extend(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        """Extend each seed against the first occurrence of its anchor.

        Returns the ``matches`` of at least ``min_words`` and the unresolved windows. Identical
        windows are compared with the same source seed, so either all are unresolved or none is.
        """
        source_seeds = deduplicate_by_key(unpack_messages(responses, self.seed))
        min_words = self.winnowing.min_words
        lookup = HashLookup(source_seeds["key"].copy())
        results = []
        for batch, seeds in self._parts(docs):
            seed_indices, source_indices = lookup.find(seeds.anchors)
            starts, ends = seeds.extend(
                seeds.places[seed_indices], source_seeds["flanks"][source_indices]
            )
            matches = _build_records(_MATCH_DTYPE, batch, seeds, starts)
            matches["end"] = matches["position"] + ends - starts
            matches["source_id"] = source_seeds["doc_id"][source_indices]

            windows = seeds.windows.take(seed_indices)
            positions = windows.values
            window_seeds = windows.owners()
            positions = positions[
                (positions < starts[window_seeds])
                | (positions + min_words > ends[window_seeds])
            ]
            unresolved = _build_records(_WINDOW, batch, seeds, positions)
            unresolved["key"] = seeds.window_hashes(positions)
            results.append(
                (
                    _merge_overlapping_matches(
                        matches[ends - starts >= min_words]
                    ).tobytes(),
                    unresolved.tobytes(),
                )
            )
        matches, records = map(pa.array, zip(*results))
        block = pa.repeat(docs["block"][0], len(results))
        return pa.table({"block": block, "matches": matches, "records": records})

    def windows(self, extended: pa.Table) -> pa.Table:
        """Emit the unresolved windows for the final join."""
        records = unpack_messages(extended, _WINDOW)
        return self._offers(extended, records, records["doc_id"])

    def chain(self, extended: pa.Table, responses: pa.Table) -> pa.Table:
        """Merge the final join's window matches with the seed matches and group by document."""
        windows = unpack_messages(extended, _WINDOW)
        source_windows = deduplicate_by_key(unpack_messages(responses, _WINDOW))
        window_indices, source_indices = find(
            source_windows["key"].copy(), windows["key"]
        )
        window_matches = np.zeros(len(window_indices), _MATCH_DTYPE)
        for name, _ in HOLDER_DTYPE:
            window_matches[name] = windows[name][window_indices]
        window_matches["end"] = window_matches["position"] + self.winnowing.min_words
        window_matches["source_id"] = source_windows["doc_id"][source_indices]
        seed_matches = np.frombuffer(
            b"".join(extended["matches"].to_pylist()), _MATCH_DTYPE
        )
        repeats = _merge_overlapping_matches(
            np.concatenate([seed_matches, window_matches])
        )

        doc_starts = np.flatnonzero(_is_document_start(repeats))
        fields = [repeats[name].copy() for name in ("position", "end", "source_id")]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "source_id"])
        spans_per_doc = pa.ListArray.from_arrays(
            np.append(doc_starts, len(repeats)).astype(np.int32), spans
        )
        keys = [repeats[name][doc_starts] for name in frames.DOCUMENT_KEY]
        return pa.table([*keys, spans_per_doc], [*frames.DOCUMENT_KEY, "repeats"])

    def _parts(self, docs: pa.Table) -> Iterator[tuple[pa.RecordBatch, Seeds]]:
        for batch in docs.to_batches():
            for row_slice in text_blocks(batch["text"]):
                yield batch[row_slice], Seeds(batch["text"][row_slice], self.winnowing)

    def _offers(
        self, rows: pa.Table, records: np.ndarray, owners: np.ndarray
    ) -> pa.Table:
        return self.blocks.offers(
            rows["block"][0].as_py(), select_candidates(records, owners)
        )


def _build_records(
    kind: np.dtype, docs: pa.RecordBatch, seeds: Seeds, positions: np.ndarray
) -> np.ndarray:
    """Build a record for each position with its document key and word offset in that document."""
    records = np.zeros(len(positions), kind)
    row_indices = seeds.words.owners_at(positions)
    for name in frames.DOCUMENT_KEY:
        records[name] = docs[name].to_numpy()[row_indices]
    records["position"] = positions - seeds.words.bounds[row_indices]
    return records


def _is_document_start(records: np.ndarray) -> np.ndarray:
    return differs_from_previous(records["doc_id"]) | differs_from_previous(
        records["text_hash"]
    )


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Keep matches against earlier documents and merge overlaps per document, sorted by start."""
    matches = matches[matches["source_id"] < matches["doc_id"]]
    matches = matches[np.lexsort([matches[name] for name, _ in HOLDER_DTYPE[::-1]])]
    doc_offsets = np.cumsum(_is_document_start(matches)) << 32
    first_indices, _, ends = merge_spans(
        doc_offsets + matches["position"], doc_offsets + matches["end"]
    )
    merged = matches[first_indices]
    merged["end"] = ends - doc_offsets[first_indices]
    merged["source_id"] = np.minimum.reduceat(matches["source_id"], first_indices)
    return merged


def _cut_block(block: pa.StructArray) -> dict:
    texts, repeats = block.flatten()
    data = Ragged.from_binary(append_newlines(texts))
    words = split_on_whitespace(data)
    doc_offsets = words.hashes.bounds[repeats.value_parent_indices().to_numpy()]
    starts, ends, _ = (
        doc_offsets + field.to_numpy() for field in repeats.flatten().flatten()
    )
    drop_mask = span_mask(len(words.starts), starts, ends)
    return {
        "text": remove_words(data, words, drop_mask),
        "n_words": words.hashes.sizes,
        "n_removed": words.hashes.sums(drop_mask),
    }
