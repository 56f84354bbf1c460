"""Bitmap sketches that give an exact bound on set overlap using a few bits per element.

Each element flips one bit of its set's sketch. A shared element flips the same bit in both
sketches, so their Hamming distance is at most the size of the sets' symmetric difference (Sandes,
Teodoro and Melo, "Bitmap Filter", 2020). This prunes dissimilar pairs even if all their elements
are frequent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardway.llm.arrays import Ragged, offsets_from_sizes, differs_from_previous
from wardway.llm.shingles import Similarity
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

PAIR_FIELDS = "one long, other long"

# The maximum width keeps sketch dot products exact in float32.
_LEAST_BITS, _MOST_BITS = 64, 1 << 22
_PANEL_ROWS = 256


def build_sketches(sets: Ragged) -> Ragged:
    """Return each set's sketch bytes, using two bits per element rounded up to a power of two."""
    widths = (
        np.int64(1) << np.frexp(np.clip(2 * sets.sizes, _LEAST_BITS, _MOST_BITS) - 1)[1]
    )
    offsets = offsets_from_sizes(widths)
    row_ids = sets.owners()
    bit_indices = offsets[row_ids] + (
        sets.values.view(np.int64) & (widths[row_ids] - 1)
    )
    return Ragged(
        np.packbits(np.bincount(bit_indices, minlength=offsets[-1]) % 2), offsets // 8
    )


def close_blocks(
    similarity: Similarity, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate block pairs in each tile that pass the bitmap filter.

    A tile's ``left`` and ``right`` columns are arrays of (block ID, set sizes, sketches) structs.
    If ``right`` is null, ``left`` is compared with itself.
    """
    for batch in tiles:
        for left_blocks, right_blocks in zip(batch["left"], batch["right"]):
            left_groups = _group_by_width(left_blocks)
            for right in (
                _group_by_width(right_blocks) if right_blocks.is_valid else left_groups
            ):
                for left in left_groups:
                    for left_ids, right_ids in _find_candidate_pairs(
                        similarity, left, right
                    ):
                        yield pa.record_batch({"one": left_ids, "other": right_ids})


@dataclass(frozen=True)
class _SketchGroup:
    """Rows with the same sketch width, stored contiguously by block."""

    blocks: np.ndarray
    sizes: np.ndarray
    sketches: np.ndarray

    def signs(self, width: int) -> np.ndarray:
        """XOR-fold the sketches to ``width`` bytes and encode each bit as 1 or -1."""
        folded = np.bitwise_xor.reduce(
            self.sketches.reshape(len(self.sizes), -1, width), axis=1
        )
        return np.array([1, -1], np.float32)[np.unpackbits(folded, axis=1)]


def _group_by_width(packed_blocks: pa.ListScalar) -> list[_SketchGroup]:
    block_ids, sizes, sketches = packed_blocks.values.flatten()
    blocks = np.repeat(block_ids.to_numpy(), sizes.value_lengths().to_numpy())
    sizes, sketches = sizes.flatten().to_numpy(), Ragged.from_binary(sketches.flatten())
    groups = (
        np.flatnonzero(sketches.sizes == width) for width in np.unique(sketches.sizes)
    )
    return [
        _SketchGroup(
            blocks[rows], sizes[rows], sketches.take(rows).values.reshape(len(rows), -1)
        )
        for rows in groups
    ]


def _find_candidate_pairs(
    similarity: Similarity, left: _SketchGroup, right: _SketchGroup
) -> Iterator[tuple]:
    """Yield the IDs of block pairs with at least one row pair within the Hamming distance bound.

    Similar sets differ in at most (1 - threshold) / (1 + threshold) of their summed sizes.
    """
    numer, denom = similarity.ratio
    orderings = [(left, right), (right, left)]
    if any(denom * a.sizes.max() < numer * b.sizes.min() for a, b in orderings):
        return
    width = min(left.sketches.shape[1], right.sketches.shape[1])
    left_slack, right_slack = (
        (-2 * (group.sizes * (numer - denom) // (numer + denom))).astype(np.float32)
        for group in (left, right)
    )
    left_signs = left.signs(width)
    right_signs = right.signs(width).T
    right_starts = np.flatnonzero(differs_from_previous(right.blocks))
    for start in range(0, len(left_signs), _PANEL_ROWS):
        panel = slice(start, start + _PANEL_ROWS)
        scores = left_signs[panel] @ right_signs
        scores += right_slack
        is_candidate = scores >= 8 * width - left_slack[panel, None]
        left_starts = np.flatnonzero(differs_from_previous(left.blocks[panel]))
        block_mask = np.logical_or.reduceat(
            np.logical_or.reduceat(is_candidate, left_starts), right_starts, axis=1
        )
        left_idx, right_idx = np.nonzero(block_mask)
        if len(left_idx):
            yield left.blocks[panel][left_starts[left_idx]], right.blocks[
                right_starts[right_idx]
            ]
