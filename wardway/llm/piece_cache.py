"""Cache the token ids of each distinct piece per worker, since most words in a corpus repeat."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardway.llm.arrays import Ragged, mix64, ragged_arange
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Token ids are serialized as little-endian uint32, the format that trainers memory-map.
TOKEN_ID = "<u4"
# Use larger blocks than usual, since each distinct piece is looked up only once per block.
ENCODING_BLOCK_BYTES = 1 << 20

# A key holds a piece's bytes and, in its last byte, the piece's length plus one.
_KEY_BYTES = 24
_IDS_PER_SLOT = 6


class PieceCache:
    """A direct-mapped token id cache for short pieces, with ``2 ** bits`` slots of about 56 bytes.

    Each piece hashes to one slot and overwrites any existing entry. Keys are compared in full. All
    slots store their ids in a shared pool, whose older half is evicted when it is full.
    """

    def __init__(self, bits: int = 20):
        self._shift = np.uint64(64 - bits)
        self._keys = np.zeros((1 << bits, _KEY_BYTES // 8), np.uint64)
        self._starts, self._sizes = np.zeros((2, 1 << bits), np.int32)
        self._pool = np.empty(_IDS_PER_SLOT << bits, TOKEN_ID)
        self._used = 0

    def __reduce__(self):
        """Pickle as an empty cache of the same capacity."""
        return PieceCache, (64 - int(self._shift),)

    def encode(
        self, pieces: Ragged, encode_misses: Callable[[pa.Array], Ragged]
    ) -> Ragged:
        """Return each piece's token ids, calling ``encode_misses`` on a binary array of misses."""
        dict_array = pc.dictionary_encode(pieces.to_binary())
        keys, is_cacheable = _cache_keys(Ragged.from_binary(dict_array.dictionary))
        slots = (
            mix64(keys[:, 0] + mix64(keys[:, 1] + mix64(keys[:, 2]))) >> self._shift
        ).view(np.int64)
        is_hit = is_cacheable & (self._keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        cached_ids = self._stored(slots[hits])
        new_ids = encode_misses(dict_array.dictionary.take(misses))
        self._store(
            new_ids, np.flatnonzero(is_cacheable[misses]), slots[misses], keys[misses]
        )

        rows = np.empty(len(keys), np.int32)
        rows[np.append(hits, misses)] = np.arange(len(keys))
        ids = pa.concat_arrays([cached_ids.to_binary(), new_ids.to_binary()])
        return Ragged.from_binary(
            ids.take(rows[dict_array.indices.to_numpy()]), TOKEN_ID
        )

    def _stored(self, slots: np.ndarray) -> Ragged:
        pool_indices = ragged_arange(self._starts[slots], self._sizes[slots])
        return Ragged(self._pool[pool_indices.values], pool_indices.bounds)

    def _store(
        self, new_ids: Ragged, rows: np.ndarray, slots: np.ndarray, keys: np.ndarray
    ) -> None:
        rows = rows[np.unique(slots[rows], return_index=True)[1]]
        ids, slots = new_ids.take(rows), slots[rows]
        if self._used + len(ids.values) > len(self._pool):
            self._sweep()
        if self._used + len(ids.values) <= len(self._pool):
            self._keys[slots], self._sizes[slots] = keys[rows], ids.sizes
            self._starts[slots] = self._used + ids.bounds[:-1]
            self._pool[self._used : self._used + len(ids.values)] = ids.values
            self._used += len(ids.values)

    def _sweep(self) -> None:
        """Evict the entries in the older half of the pool and move the newer half to the front."""
        half = self._used // 2
        self._keys[self._starts < half] = 0
        self._starts[:] = np.maximum(self._starts - half, 0)
        self._pool[: self._used - half] = self._pool[half : self._used]
        self._used -= half


def _cache_keys(pieces: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's key as a row of integers, and a mask of pieces short enough to cache."""
    padded = np.append(pieces.values, np.zeros(_KEY_BYTES, np.uint8))
    sizes = np.minimum(pieces.sizes, _KEY_BYTES).astype(np.uint8)
    keys = np.lib.stride_tricks.sliding_window_view(padded, _KEY_BYTES)[
        pieces.bounds[:-1]
    ]
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < sizes[:, None]
    keys[:, -1] = sizes + 1
    return keys.view(np.uint64), sizes < _KEY_BYTES
