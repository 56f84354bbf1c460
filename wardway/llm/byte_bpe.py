"""Byte-level BPE encoding and decoding using a table of merge ranks.

``Pretokenizer`` splits text into pieces. BPE merges run only on pieces that the worker has not
already cached. Neither encoding nor decoding requires a shuffle.
"""

import base64
import heapq
from array import array
from collections.abc import Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, conv, lit, substr, when

from wardway.llm import frames
from wardway.llm.arrays import Ragged, differs_from_previous, find
from wardway.llm.piece_cache import ENCODING_BLOCK_BYTES, TOKEN_ID, PieceCache
from wardway.llm.pretokenizer import Pretokenizer
from wardway.llm.texts import code_points, is_continuation, text_blocks
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Vectorised merging takes one pass per merge, so longer pieces each use a priority queue instead.
MAX_VECTORIZED_LENGTH = 64

_NO_MERGE = np.iinfo(np.int32).max


def load_ranks(path: str) -> dict[bytes, int]:
    """Load a local rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs_df: DataFrame, ranks: Mapping[bytes, int], round_trip: bool = False
) -> DataFrame:
    """Add ``n_tokens``, the token ``ids`` and their ``offsets`` to each document.

    Ids and offsets are packed as little-endian uint32 values. Each offset is the byte position at
    which its token ends. ``round_trip`` also adds ``decoded``, the ids decoded back to bytes.
    Null or empty text produces no tokens, and there are no special tokens. When pairs have equal
    rank, the leftmost is merged first.
    """
    fields = (
        "n_tokens long, ids binary, offsets binary" + ", decoded binary" * round_trip
    )
    kernel = partial(_encode_block, Codec(ranks), round_trip)
    return frames.annotate(docs_df, kernel, fields, ENCODING_BLOCK_BYTES)


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode packed ``ids`` into ``decoded`` bytes. Null is treated as empty; unknown ids raise."""
    ids = coalesce("ids", lit(b""))
    kernel = partial(_decode_block, Codec(ranks))
    return frames.annotate(encoded_df, kernel, "decoded binary", source=ids)


def token_bytes(start: Column, end: Column) -> Column:
    """Slice the bytes of tokens ``[start, end)`` from an encoded row's text using its offsets."""

    def byte_offset(index: Column) -> Column:
        positions = [index * 4 - i for i in range(4)]
        big_endian = concat(*[substr("offsets", pos, lit(1)) for pos in positions])
        return when(index > 0, conv(F.hex(big_endian), 16, 10).cast("int")).otherwise(0)

    data = frames.sanitized_text().cast("binary")
    return substr(data, byte_offset(start) + 1, byte_offset(end) - byte_offset(start))


class Codec:
    """Encodes and decodes blocks of texts with a vocabulary that uses ranks as token ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_id.get, range(max(by_id) + 1)), pa.large_binary()
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._merged = np.array([rank for _, rank in merges], np.int32)
        self._pretokenizer = Pretokenizer()
        self._cache = PieceCache()

    def encode(self, block: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        data = Ragged.from_binary(block)
        starts = np.concatenate(
            [
                data.bounds[chunk.start] + self._starts(block[chunk])
                for chunk in text_blocks(block)
            ]
        )
        pieces = Ragged(data.values, np.append(starts, len(data.values)))
        ids = self._cache.encode(pieces, self._merge)
        return Ragged(ids.values, ids.bounds[np.searchsorted(starts, data.bounds)])

    def decode(self, ids: Ragged) -> tuple[Ragged, Ragged]:
        """Return the decoded bytes of each row and each token's end offset within its row."""
        tokens = self._tokens.take(ids.values)
        if tokens.null_count:
            raise ValueError("some ids are not in the vocabulary")
        decoded = Ragged.from_binary(tokens)
        bounds = decoded.bounds[ids.bounds]
        offsets = (decoded.bounds[1:] - np.repeat(bounds[:-1], ids.sizes)).astype(
            TOKEN_ID
        )
        return Ragged(decoded.values, bounds), Ragged(offsets, ids.bounds)

    def _starts(self, block: pa.Array) -> np.ndarray:
        char_offsets = np.flatnonzero(
            ~is_continuation(Ragged.from_binary(block).values)
        )
        return char_offsets[self._pretokenizer.piece_starts(code_points(block))]

    def _merge(self, uncached: pa.Array) -> Ragged:
        ranks = self._ranks
        pieces = uncached.to_numpy(zero_copy_only=False).tolist()
        short = [
            piece
            for piece in pieces
            if len(piece) <= MAX_VECTORIZED_LENGTH and piece not in ranks
        ]
        merged = self._merge_in_step(Ragged.from_binary(pa.array(short, pa.binary())))
        ids_by_piece = dict(
            zip(short, merged.to_binary().to_numpy(zero_copy_only=False))
        )
        packed = [
            ids_by_piece.get(piece) or self._merge_singly(piece) for piece in pieces
        ]
        return Ragged.from_binary(pa.array(packed, pa.large_binary()), TOKEN_ID)

    def _merge_in_step(self, pieces: Ragged) -> Ragged:
        """Merge the lowest-rank pair of every piece in vectorised passes until none remain."""
        ids = self._byte_ids[pieces.values]
        bounds = pieces.bounds
        is_last = np.zeros(len(ids), bool)
        is_last[bounds[1:] - 1] = True
        ranks = np.empty_like(ids)
        stale = np.arange(len(ids))
        while len(stale):
            ranks[stale] = _NO_MERGE
            left = stale[~is_last[stale]]
            matches, positions = find(
                self._pairs, ids[left].astype(np.int64) << 32 | ids[left + 1]
            )
            ranks[left[matches]] = self._merged[positions]
            best = np.minimum.reduceat(ranks, bounds[:-1])
            tied = np.flatnonzero(
                (ranks == np.repeat(best, np.diff(bounds))) & (ranks < _NO_MERGE)
            )
            selected = tied[
                differs_from_previous(np.searchsorted(bounds, tied, "right"))
            ]
            # Overwrite the right token so the merged token inherits its end-of-piece flag.
            ids[selected + 1] = ranks[selected]
            keep_mask = np.ones(len(ids), bool)
            keep_mask[selected] = False
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            bounds = bounds - np.searchsorted(selected, bounds)
            merged = selected - np.arange(len(selected))
            stale = np.concatenate([merged, merged[merged > 0] - 1])
        return Ragged(ids.astype(TOKEN_ID), bounds)

    def _merge_singly(self, piece: bytes) -> bytes:
        """Merge one piece of any length using flat arrays, at about 20 bytes per input byte.

        Candidate pairs are queued in one bucket per rank. New pairs whose rank is at or below the
        current bucket's must be merged immediately, so they go on a small separate heap.
        """
        ranks, size = self._ranks, len(piece)
        if piece in ranks:
            return ranks[piece].to_bytes(4, "little")
        # Linked list of tokens: ends maps start to end (0 if removed), starts maps end to start.
        ends = array("i", range(1, size + 2))
        starts = array("i", range(-1, size))
        buckets, rank_heap, immediate_heap, current_rank = {}, [], [], -1

        def get_pair_rank(start: int) -> int | None:
            middle = ends[start]
            return ranks.get(piece[start : ends[middle]]) if 0 < middle < size else None

        def enqueue_pair(start: int) -> None:
            if (rank := get_pair_rank(start)) is None:
                return
            if rank <= current_rank:
                heapq.heappush(immediate_heap, (rank, start))
            elif rank in buckets:
                buckets[rank].append(start)
            else:
                buckets[rank] = array("i", [start])
                heapq.heappush(rank_heap, rank)

        def merge_pair(rank: int, start: int) -> None:
            if get_pair_rank(start) == rank:
                middle = ends[start]
                ends[start], ends[middle] = ends[middle], 0
                starts[ends[start]] = start
                enqueue_pair(start)
                if start:
                    enqueue_pair(starts[start])

        for start in range(size):
            enqueue_pair(start)
        while rank_heap:
            current_rank = heapq.heappop(rank_heap)
            for start in memoryview(np.sort(buckets.pop(current_rank))):
                merge_pair(current_rank, start)
                while immediate_heap:
                    merge_pair(*heapq.heappop(immediate_heap))
        ids = (
            ranks[piece[start : ends[start]]] for start in range(size) if ends[start]
        )
        return np.fromiter(ids, TOKEN_ID).tobytes()


def _encode_block(codec: Codec, round_trip: bool, block: pa.Array) -> dict:
    ids = codec.encode(block)
    decoded, offsets = codec.decode(ids)
    columns = {
        "n_tokens": ids.sizes,
        "ids": ids.to_binary(),
        "offsets": offsets.to_binary(),
    }
    return columns | {"decoded": decoded.to_binary()} if round_trip else columns


def _decode_block(codec: Codec, block: pa.Array) -> dict:
    decoded, _ = codec.decode(Ragged.from_binary(block, TOKEN_ID))
    return {"decoded": decoded.to_binary()}
