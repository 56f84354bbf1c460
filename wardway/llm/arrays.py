"""Vectorised array operations for processing a block of documents within a task."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def from_binary(rows: pa.Array, dtype: str | type = np.uint8) -> "Ragged":
        """View an Arrow string or binary array without nulls as rows of ``dtype`` values."""
        rows = rows.cast(pa.large_binary())
        _, offset_buffer, data = rows.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64, len(rows) + 1, rows.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return Ragged(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def owners_at(self, indices: np.ndarray) -> np.ndarray:
        """Map flat value indices to row indices."""
        return np.searchsorted(self.bounds, indices, "right") - 1

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``weights``, which has one entry per value."""
        totals = np.zeros(
            len(self), np.float64 if weights.dtype.kind == "f" else np.int64
        )
        nonempty = self.sizes > 0
        totals[nonempty] = np.add.reduceat(
            weights, self.bounds[:-1][nonempty], dtype=totals.dtype
        )
        return totals

    def at(self, indices: np.ndarray) -> "Ragged":
        """Select the values at ascending flat indices, keeping each in its original row."""
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select whole rows by index."""
        indices = ragged_arange(self.bounds[rows], self.sizes[rows])
        return Ragged(self.values[indices.values], indices.bounds)

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return the sorted distinct values of each row and their counts."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_run_start = differs_from_previous(values)
        is_run_start[self.bounds[:-1][self.sizes > 0]] = True
        run_starts = np.flatnonzero(is_run_start)
        return Ragged(values, self.bounds).at(run_starts), np.diff(
            run_starts, append=len(values)
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = (
            pa.array(self.bounds * self.values.itemsize).cast(pa.int32()).buffers()[1]
        )
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_list(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


class RollingHash:
    """Computes the Karp-Rabin hash of any slice of a 64-bit array in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(GOLDEN, len(values)), out=self._sums[1:])
        self._unshift = _powers(pow(GOLDEN, -1, 2**64), len(values))

    def windows(self, length: int) -> np.ndarray:
        """Hash every full sliding window of ``length`` values."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._unshift[: len(sums)]

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the values in each ``[start, end)`` span."""
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ragged_arange(starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Build a ragged array whose rows are ``arange(start, start + size)``."""
    offsets = offsets_from_sizes(sizes)
    return Ragged(
        np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1]), offsets
    )


def window_starts(rows: Ragged, length: int) -> Ragged:
    """Return the flat start indices of the windows of ``length`` values that fit in each row."""
    return ragged_arange(rows.bounds[:-1], np.maximum(rows.sizes - length + 1, 0))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any ``[start, end)`` span."""
    order = np.argsort(starts, kind="stable")
    starts, ends = merge_spans(starts[order], ends[order])[1:]
    boundaries = np.concatenate([[0], np.stack([starts, ends], axis=1).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def merge_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping sorted spans and return each group's first index, start and end."""
    max_ends = np.maximum.accumulate(ends)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= max_ends[:-1]
    first_indices = np.flatnonzero(is_group_start)
    return (
        first_indices,
        starts[first_indices],
        max_ends[np.roll(first_indices, -1) - 1],
    )


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``values`` found in ``sorted_keys`` and their first positions there."""
    positions = np.searchsorted(sorted_keys, values)
    matches = np.flatnonzero(positions < len(sorted_keys))
    matches = matches[sorted_keys[positions[matches]] == values[matches]]
    return matches, positions[matches]


class HashLookup:
    """A sorted index of 64-bit hashes with a leading-bit prefilter that rejects most misses."""

    def __init__(self, sorted_hashes: np.ndarray):
        self.hashes = sorted_hashes
        prefix_bits = min(26, max(16, len(sorted_hashes).bit_length() + 5))
        self._shift = np.uint64(64 - prefix_bits)
        self._taken = np.zeros(1 << prefix_bits, bool)
        self._taken[sorted_hashes >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching ``values`` and their first positions in ``hashes``."""
        candidates = np.flatnonzero(self._taken[(values >> self._shift).view(np.int64)])
        matches, positions = find(self.hashes, values[candidates])
        return candidates[matches], positions


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(MIX_1)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(MIX_2)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit content hash of each span of ``values``, reading eight bytes at a time."""
    padded = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts, sizes = starts * values.itemsize, (ends - starts) * values.itemsize

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        content = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(content + mix64(bytes_left.view(np.uint64)))

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    tails = ragged_arange(
        np.ones(len(long_spans), np.int64), (sizes[long_spans] - 1) // 8
    )
    span_ids = np.repeat(long_spans, tails.sizes)
    offsets = tails.values * 8
    tail_hashes = hash_chunks(starts[span_ids] + offsets, sizes[span_ids] - offsets)
    hashes[long_spans] = mix64(
        hashes[long_spans] + np.add.reduceat(tail_hashes, tails.bounds[:-1])
    )
    return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
