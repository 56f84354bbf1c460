"""Write a corpus as one stream of compressed token ids, and read it back.

The stream is stored as two Parquet tables, so it works on any storage that Spark supports:

``token_segments``
    One file, or part, per range of document ids. Each row is a segment of complete documents: their
    ids and lengths, their tokens as ``patched_blocks``, the block offset index, and the segment's
    offset within its part.
``token_parts``
    The start offset of each part in the stream. It is written last and acts as a commit marker.

Parts do not depend on each other's lengths, so the text is shuffled and encoded only once.
"""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col
from tokenizers import Tokenizer

from wardway import folders
from wardway.llm import frames
from wardway.llm.arrays import Ragged, offsets_from_sizes
from wardway.llm.patched_blocks import BLOCK_VALUES, pack, unpack
from wardway.llm.piece_cache import ENCODING_BLOCK_BYTES, PieceCache
from wardway.llm.texts import in_range, text_blocks
from wardway.operators.relational import create_local_df
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

SEGMENTS, PARTS = "token_segments", "token_parts"

_SEGMENT_FIELDS = (
    "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>,"
    " block_starts binary, blocks binary"
)
_PART_FIELDS = "part int, start long, n_tokens long"
_WORDS_PER_CALL, _CACHE_BITS = 512, 21
_SENTENCE_PUNCTUATION = b".,;:!?"

# Entries in a tokenizer's config. These normalizers never act across the start of a word,
# except on whitespace.
_LOCAL_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# These pre-tokenizers drop whitespace and split letters from trailing punctuation.
_WORD_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids in ``doc_id`` order.

    ``tokenizer_file`` is a local file in the ``tokenizers`` format. ``percentile`` is the percentage
    of a block's values that must fit its bit width. A null or empty text encodes to just ``end_id``.
    Null document ids sort last, and ties are broken by text hash. Other columns are not stored.
    The write fails if ``folder`` already contains a stream.
    """
    spark = docs.sparkSession
    keyed_docs = docs.select(
        *frames.document_key(), frames.sanitized_text().alias("text")
    )
    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("text_hash")
    )
    encoder = frames.broadcast_with_code(
        spark, WordEncoder(Tokenizer.from_file(str(tokenizer_file)))
    )
    encode = partial(_encode_partition, encoder, end_id, percentile)
    # Segments are large and already compressed, so disable compression and keep row groups small.
    options = {
        "compression": "none",
        "parquet.enable.dictionary": False,
        "parquet.block.size": 32 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    writer = frames.map_batches(sorted_docs, encode, _SEGMENT_FIELDS).write.options(
        **options
    )
    writer.parquet(folders.join(folder, SEGMENTS))

    # Only one row per file is collected to the driver.
    parts = sorted(
        _read_segments(spark, folder).groupBy("part").agg(F.sum("n_tokens")).collect()
    )
    part_starts = accumulate((size for _, size in parts), initial=0)
    index = [(part, start, size) for (part, size), start in zip(parts, part_starts)]
    create_local_df(spark, index, _PART_FIELDS).coalesce(1).write.parquet(
        folders.join(folder, PARTS)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    The token ids include the end token and are packed as little-endian unsigned 32-bit integers.
    """
    part_starts = frames.broadcast_with_code(
        spark, {part: start for part, start, _ in _parts(spark, folder)}
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return frames.map_batches(
        _read_segments(spark, folder), partial(_unpack_documents, part_starts), schema
    )


def read_token_range(
    spark: SparkSession, folder: str, first: int, end: int
) -> DataFrame:
    """Return the tokens in ``[first, end)`` as contiguous ``ids`` with their ``start`` offsets.

    Only the files and blocks that overlap the range are read and unpacked.
    """
    parts = _parts(spark, folder)
    part_starts = {
        part: start
        for part, start, size in parts
        if start < end and start + size > first
    }
    part_filter = col("part").between(
        min(part_starts, default=0), max(part_starts, default=-1)
    )
    decode = partial(_unpack_range, part_starts, first, end)
    segments = _read_segments(spark, folder).filter(part_filter)
    return frames.map_batches(segments, decode, "start long, ids binary")


def encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer's config guarantees that words are encoded independently."""
    config = json.loads(tokenizer.to_str())
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]

    def may_span_words(added_token: dict) -> bool:
        text = added_token["content"]
        text += tokenizer.normalizer.normalize_str(text) if normalizer else ""
        has_word_boundary = any(
            char.isspace() or char in _SENTENCE_PUNCTUATION.decode() for char in text
        )
        return has_word_boundary or added_token["single_word"]

    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and first_step in _WORD_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and not config["model"].get("dropout")
        and not any(map(may_span_words, config["added_tokens"]))
    )


class WordEncoder:
    """Tokenizes each distinct word once and caches the result.

    Falls back to tokenizing whole texts unless per-word encoding is known to be equivalent. A word
    starts at ASCII whitespace, or at sentence punctuation that follows an ASCII letter.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._cache = PieceCache(_CACHE_BITS)
        self._by_word = encodes_words_independently(tokenizer)

    def encode(self, block: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if self._by_word:
            return self._encode_words(block)
        return self._cache.encode(Ragged.from_binary(block), self._encode_all)

    def _encode_words(self, block: pa.Array) -> Ragged:
        data = Ragged.from_binary(block)
        values = data.values
        is_word_start = (values == ord(" ")) | in_range(values, "\t", "\r")
        follows_letter = in_range(values[:-1] | np.uint8(0x20), "a", "z")
        for punctuation in _SENTENCE_PUNCTUATION:
            is_word_start[1:] |= follows_letter & (values[1:] == punctuation)
        is_word_start[data.bounds[:-1][data.sizes > 0]] = True
        starts = np.flatnonzero(is_word_start)
        words = Ragged(values, np.append(starts, len(values)))
        ids = self._cache.encode(words, self._encode_all)
        return Ragged(ids.values, ids.bounds[np.searchsorted(starts, data.bounds)])

    def _encode_all(self, cache_misses: pa.Array) -> Ragged:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        pieces = cache_misses.view(pa.string()).to_numpy(zero_copy_only=False).tolist()
        id_lists = []
        for start in range(0, len(pieces), _WORDS_PER_CALL):
            id_lists += [
                encoding.ids
                for encoding in encode(pieces[start : start + _WORDS_PER_CALL])
            ]
        ids = pa.array(id_lists, pa.large_list(pa.uint32()))
        return Ragged(ids.values.to_numpy(), ids.offsets.to_numpy())


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_FIELDS).parquet(folders.join(folder, SEGMENTS))


def _parts(spark: SparkSession, folder: str) -> list:
    return (
        spark.read.schema(_PART_FIELDS).parquet(folders.join(folder, PARTS)).collect()
    )


def _encode_partition(
    encoder: Broadcast,
    end_id: int,
    percentile: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Each task has one core, but by default the tokenizer starts a thread per core on the host.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    offset = 0
    for batch in batches:
        for row_slice in text_blocks(batch["text"], ENCODING_BLOCK_BYTES):
            ids = encoder.value.encode(batch["text"][row_slice])
            stream = np.insert(ids.values, ids.bounds[1:], end_id)
            packed, block_starts = pack(stream, percentile)
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "offset": [offset],
                    "n_tokens": [len(stream)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(ids)], batch["doc_id"][row_slice]
                    ),
                    "lengths": [ids.sizes + 1],
                    "block_starts": [block_starts.astype("<u4").tobytes()],
                    "blocks": [packed.tobytes()],
                }
            )
            offset += len(stream)


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.slice(row, 1).to_pylist()[0]


def _unpack_ids(segment: dict, first: int, end: int) -> np.ndarray:
    block_index = np.frombuffer(segment["block_starts"], "<u4").astype(np.int64)
    block_starts = block_index[first // BLOCK_VALUES : -(-end // BLOCK_VALUES)]
    ids = unpack(np.frombuffer(segment["blocks"], np.uint8), block_starts)
    return ids[first % BLOCK_VALUES :][: end - first]


def _unpack_documents(
    part_starts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in _iter_segments(batches):
        ids = Ragged(
            _unpack_ids(segment, 0, segment["n_tokens"]),
            offsets_from_sizes(segment["lengths"]),
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                "start": part_starts.value[segment["part"]]
                + segment["offset"]
                + ids.bounds[:-1],
                "n_tokens": ids.sizes,
                "ids": ids.to_binary(),
            }
        )


def _unpack_range(
    part_starts: dict[int, int], first: int, end: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segment in _iter_segments(batches):
        segment_start = part_starts[segment["part"]] + segment["offset"]
        local_start = max(first - segment_start, 0)
        local_end = min(end - segment_start, segment["n_tokens"])
        if local_start < local_end:
            ids = _unpack_ids(segment, local_start, local_end).tobytes()
            yield pa.record_batch(
                {"start": [segment_start + local_start], "ids": [ids]}
            )
