"""Min-plus arithmetic on the tiles of a distance matrix. Runs inside Spark tasks.

Each tile is one row holding its grid coordinates (``i``, ``j``), its row and column nodes
(``origins``, ``destinations``) and its ``minutes`` in row-major order. If ``cells`` is not null,
the tile is still sparse and ``minutes`` holds only the values at those indices.
"""

import numpy as np
import pyarrow as pa


def relax(group: pa.Table, pivot: int) -> pa.Table:
    """Relax one tile's distances using paths through the nodes of block ``pivot``.

    ``group`` holds the target tile (``to_i``, ``to_j``) and copies of the tiles it depends on: the
    diagonal pivot tile if the target is in the pivot row or column, otherwise the tiles at
    (``to_i``, ``pivot``) and (``pivot``, ``to_j``).
    """
    coords = list(zip(group["i"].to_pylist(), group["j"].to_pylist()))
    tiles = {coord: group.slice(row, 1) for row, coord in enumerate(coords)}
    i = group["to_i"][0].as_py()
    j = group["to_j"][0].as_py()
    if (i, j) not in tiles:
        # An empty block (no nodes hashed to it) has no tiles.
        return group.slice(0, 0).drop_columns(["to_i", "to_j"])
    target = tiles[i, j].drop_columns(["to_i", "to_j"])

    if (pivot, pivot) in tiles:
        closure = _min_plus_closure(_to_dense(tiles[pivot, pivot]))
        if i == j:
            return _with_minutes(target, closure)
        left, right = (
            (closure, _to_dense(target)) if i == pivot else (_to_dense(target), closure)
        )
    elif len(tiles) > 1:
        left = _to_dense(tiles[i, pivot])
        right = _to_dense(tiles[pivot, j])
    else:
        return target
    return _with_minutes(target, _min_plus_update(_to_dense(target), left, right))


def _to_dense(tile: pa.Table) -> np.ndarray:
    shape = len(tile["origins"][0]), len(tile["destinations"][0])
    cells = tile["cells"][0]
    minutes = tile["minutes"][0].values.to_numpy()
    if not cells.is_valid:
        return minutes.reshape(shape).copy()
    matrix = np.full(shape, np.inf)
    np.minimum.at(matrix.reshape(-1), cells.values.to_numpy(), minutes)
    return matrix


def _min_plus_closure(matrix: np.ndarray) -> np.ndarray:
    np.fill_diagonal(matrix, 0.0)
    return _min_plus_update(matrix, matrix, matrix)


def _min_plus_update(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    for k in np.flatnonzero(
        np.isfinite(left).any(axis=0) & np.isfinite(right).any(axis=1)
    ):
        np.minimum(matrix, left[:, k, None] + right[k], out=matrix)
    return matrix


def _with_minutes(tile: pa.Table, matrix: np.ndarray) -> pa.Table:
    for name, value in (("cells", None), ("minutes", matrix.ravel())):
        field = tile.schema.field(name)
        tile = tile.set_column(
            tile.column_names.index(name), field, pa.array([value], field.type)
        )
    return tile
