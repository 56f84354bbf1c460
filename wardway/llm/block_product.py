"""Tiled multiplication of the document-by-shingle incidence matrix by its transpose."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardway.llm.arrays import Ragged, differs_from_previous, find, ragged_arange
from wardway.llm.components import local_roots
from wardway.llm.shingles import Similarity
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

LINK_FIELDS = "one long, other long, overlap long, jaccard double"
SUMMARY_FIELDS = "node long, parent long, links long"

# Columns with more than _THIN_COLUMN entries in a block use dense multiplication, in column panels.
_THIN_COLUMN, _PANEL_COLUMNS = 4, 2048


@dataclass(frozen=True)
class Block:
    """A block of rows: each shingle set's node id, document count, size and shared columns."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    columns: Ragged

    @staticmethod
    def from_arrow(rows: pa.ListScalar) -> "Block":
        """Build a block from an Arrow list of structs with the same four fields in order."""
        *scalar_fields, columns = rows.values.flatten()
        offsets = columns.offsets.to_numpy().astype(np.int64)
        entries = Ragged(columns.flatten().to_numpy(), offsets - offsets[0])
        return Block(*(field.to_numpy() for field in scalar_fields), entries)


def overlap_counts(left: Ragged, right: Ragged) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows."""
    order = np.argsort(right.values)
    sorted_columns = right.values[order]
    column_starts = np.flatnonzero(differs_from_previous(sorted_columns))
    inverted_index = Ragged(right.owners()[order], np.append(column_starts, len(order)))
    column_sizes = inverted_index.sizes
    matches, columns = find(sorted_columns[column_starts], left.values)
    rows = left.owners()[matches]
    is_sparse = column_sizes[columns] <= _THIN_COLUMN

    def get_postings(column_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entries = ragged_arange(column_starts[column_ids], column_sizes[column_ids])
        return entries.owners(), inverted_index.values[entries.values]

    entry_indices, right_rows = get_postings(columns[is_sparse])
    cells = rows[is_sparse][entry_indices] * len(right) + right_rows
    counts = np.bincount(cells, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )

    dense_columns, dense_indices = np.unique(columns[~is_sparse], return_inverse=True)
    rows = rows[~is_sparse]
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        panel = dense_columns[start : start + _PANEL_COLUMNS]
        in_panel = (dense_indices >= start) & (dense_indices < start + len(panel))
        left_panel = np.zeros((len(left), len(panel)), np.float32)
        left_panel[rows[in_panel], dense_indices[in_panel] - start] = 1
        right_panel = np.zeros((len(panel), len(right)), np.float32)
        right_panel[get_postings(panel)] = 1
        counts += (left_panel @ right_panel).astype(np.int64)
    return counts


def list_links(
    similarity: Similarity, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one ``LINK_FIELDS`` row per similar pair."""
    for left, right, left_idx, right_idx, overlaps in _find_similar_pairs(
        similarity, tiles
    ):
        union_sizes = left.sizes[left_idx] + right.sizes[right_idx] - overlaps
        links = [
            left.nodes[left_idx],
            right.nodes[right_idx],
            overlaps,
            overlaps / union_sizes,
        ]
        yield pa.record_batch(links, ["one", "other", "overlap", "jaccard"])


def summarise(
    similarity: Similarity, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate each tile into one ``SUMMARY_FIELDS`` row per linked shingle set.

    Each row has the smallest node id in the set's component and its linked document count, both
    local to the tile. This avoids emitting every pair in a large cluster of similar sets.
    """
    for left, right, left_idx, right_idx, _ in _find_similar_pairs(similarity, tiles):
        nodes, local_ids = np.unique(
            np.append(left.nodes, right.nodes), return_inverse=True
        )
        src = local_ids[left_idx]
        dst = local_ids[len(left.nodes) + right_idx]
        link_counts = np.bincount(src, right.copies[right_idx], len(nodes))
        link_counts += np.bincount(dst, left.copies[left_idx], len(nodes))
        parents = nodes[local_roots(len(nodes), src, dst)]
        summary = [
            col[link_counts > 0]
            for col in (nodes, parents, link_counts.astype(np.int64))
        ]
        yield pa.record_batch(summary, ["node", "parent", "links"])


def _find_similar_pairs(
    similarity: Similarity, tiles: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield both blocks, the matching row indices and overlaps for each tile with similar pairs.

    A tile with a null right block is on the diagonal, so only its upper triangle is used.
    """
    numer, denom = similarity.ratio
    for batch in tiles:
        for left_rows, right_rows in zip(batch["left"], batch["right"]):
            left = Block.from_arrow(left_rows)
            right = Block.from_arrow(right_rows) if right_rows.is_valid else left
            counts = overlap_counts(left.columns, right.columns)
            mask = counts * (numer + denom) >= numer * np.add.outer(
                left.sizes, right.sizes
            )
            left_idx, right_idx = np.nonzero(
                mask if right_rows.is_valid else np.triu(mask, 1)
            )
            if len(left_idx):
                yield left, right, left_idx, right_idx, counts[left_idx, right_idx]
