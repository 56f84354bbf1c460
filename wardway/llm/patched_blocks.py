"""Patched frame-of-reference (PFOR) compression for unsigned 32-bit integers.

Values are packed in blocks of 128. Each block stores the differences from its minimum, at the bit
width needed for a chosen percentile of them. Larger differences are exceptions, whose high bits are
stored separately. The block layout is as follows, with little-endian integers:

==============  ===================================================================================
header          minimum (4 bytes), width, number of exceptions, bytes of high bits per exception
low bits        one 16-byte bit plane per bit of the width, lowest bit and first value first
exception list  each exception's index in the block (1 byte) and its high bits
==============  ===================================================================================

The index of block offsets allows random access to any block.
"""

import math

import numpy as np

from wardway.llm.arrays import offsets_from_sizes, ragged_arange
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_VALUES = 128

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("spill", "u1")]
)
_PLANE = np.dtype((np.void, BLOCK_VALUES // 8))


def pack(values: np.ndarray, percentile: float = 90) -> tuple[np.ndarray, np.ndarray]:
    """Compress ``values`` and return the packed bytes and the start offset of each block.

    A partial final block is padded with its last value.
    """
    padded = np.pad(values.astype(np.uint32), (0, -len(values) % BLOCK_VALUES), "edge")
    blocks = padded.reshape(-1, BLOCK_VALUES)
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    cutoff_rank = max(1, math.ceil(BLOCK_VALUES * percentile / 100))
    headers["width"] = _bit_length(np.sort(blocks)[:, cutoff_rank - 1])
    high_bits = blocks >> headers["width"].astype(np.uint32)[:, None]
    exception_indices = np.flatnonzero(high_bits != 0)
    headers["exceptions"] = np.bincount(
        exception_indices // BLOCK_VALUES, minlength=len(blocks)
    )
    headers["spill"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    bounds = offsets_from_sizes(
        _exception_list_offsets(headers) + headers["exceptions"] * _entry_sizes(headers)
    )
    data = np.zeros(bounds[-1], np.uint8)
    block_offsets = bounds[:-1]
    _record_view(data, _HEADER)[block_offsets] = headers
    for bit, rows, plane_offsets in _iter_bit_planes(headers, block_offsets):
        if bit % 8 == 0:
            byte_plane = (blocks >> np.uint32(bit)).astype(np.uint8)
        plane = np.packbits(byte_plane & np.uint8(1 << bit % 8), bitorder="little")
        _record_view(data, _PLANE)[plane_offsets] = plane.view(_PLANE)[rows]
    block_ids, entry_offsets = _exception_entries(headers, block_offsets)
    data[entry_offsets] = exception_indices % BLOCK_VALUES
    high_bits = high_bits.ravel()[exception_indices]
    n_bytes = headers["spill"][block_ids]
    for byte in range(n_bytes.max(initial=0)):
        data[entry_offsets[n_bytes > byte] + 1 + byte] = high_bits[
            n_bytes > byte
        ] >> np.uint32(8 * byte)
    return data, block_offsets


def unpack(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decompress the blocks at ``block_offsets``, including any padding in the final block."""
    headers = _record_view(data, _HEADER)[block_offsets]
    byte_planes = np.zeros((4, len(block_offsets), BLOCK_VALUES), np.uint8)
    for bit, rows, plane_offsets in _iter_bit_planes(headers, block_offsets):
        plane = np.zeros(len(block_offsets), _PLANE)
        plane[rows] = _record_view(data, _PLANE)[plane_offsets]
        bits = np.unpackbits(plane.view(np.uint8), bitorder="little")
        byte_planes[bit // 8] |= bits.reshape(-1, BLOCK_VALUES) * np.uint8(1 << bit % 8)
    blocks = byte_planes[0].astype(np.uint32)
    for byte in range(1, (int(headers["width"].max(initial=0)) + 7) // 8):
        blocks |= byte_planes[byte].astype(np.uint32) << np.uint32(8 * byte)
    block_ids, entry_offsets = _exception_entries(headers, block_offsets)
    high_bits = np.zeros(len(entry_offsets), np.uint32)
    n_bytes = headers["spill"][block_ids]
    for byte in range(n_bytes.max(initial=0)):
        byte_values = data[entry_offsets[n_bytes > byte] + 1 + byte].astype(np.uint32)
        high_bits[n_bytes > byte] |= byte_values << np.uint32(8 * byte)
    blocks.ravel()[block_ids * BLOCK_VALUES + data[entry_offsets]] |= (
        high_bits << headers["width"][block_ids]
    )
    blocks += headers["minimum"][:, None]
    return blocks.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _record_view(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """View the bytes as overlapping records, one starting at each byte offset."""
    return np.ndarray(max(0, len(data) - dtype.itemsize + 1), dtype, data, strides=(1,))


def _iter_bit_planes(headers: np.ndarray, block_offsets: np.ndarray):
    """Yield each bit position, the blocks that have a plane for it, and the planes' byte offsets."""
    for bit in range(headers["width"].max(initial=0)):
        rows = np.flatnonzero(headers["width"] > bit)
        yield bit, rows, block_offsets[rows] + _HEADER.itemsize + bit * _PLANE.itemsize


def _exception_list_offsets(headers: np.ndarray) -> np.ndarray:
    return _HEADER.itemsize + headers["width"].astype(np.int64) * _PLANE.itemsize


def _entry_sizes(headers: np.ndarray) -> np.ndarray:
    return 1 + headers["spill"].astype(np.int64)


def _exception_entries(
    headers: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception entry."""
    entry_indices = ragged_arange(
        np.zeros(len(block_offsets), np.int64), headers["exceptions"].astype(np.int64)
    )
    block_ids = entry_indices.owners()
    list_offsets = block_offsets + _exception_list_offsets(headers)
    return (
        block_ids,
        list_offsets[block_ids]
        + entry_indices.values * _entry_sizes(headers)[block_ids],
    )
