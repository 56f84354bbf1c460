"""PCA whitening: project embeddings onto their principal axes and scale each to unit variance.

The covariance is exact and therefore independent of partitioning. Vectors are quantised to integers
and centred. Spark computes the sum of squares of each dimension and of each pairwise sum of
dimensions, and the polarisation identity ``2 cov(a, b) = var(a + b) - var(a) - var(b)`` derives the
covariances from those variances without rounding. Only the eigenvectors are floating point.

Fitting scans the vectors twice and shuffles one triangle of the matrix per task. Whitening is a
single pass with no shuffle. All rows are included, even duplicates and rows with a null id. Extra
columns pass through, but are overwritten if they share a name with an output column.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    floor,
    forall,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from wardway.llm import frames
from wardway.llm.arrays import Ragged
from wardway.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Above this value, a double cannot represent every integer exactly.
MAX_ENTRY = 2**53

# Exact sums are split into two digits in this base, which Spark sums separately to avoid overflow.
_BASE = 10**24
_EXACT = pa.decimal128(38, 0)
_EXACT_LIMIT = 10**38
_ENTRIES_PER_BLOCK = 1 << 17


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: row count, exact per-dimension sums and principal axes.

    ``axes`` holds one unit eigenvector per column, in descending eigenvalue order. ``variances``
    holds the eigenvalues, and ``total_variance`` is the trace of the covariance matrix.
    """

    rows: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Add a ``vector`` column: each ``embedding`` entry times ``scale``, floored to an integer.

    Rows are dropped if the embedding is null or has an entry that is null, non-finite, or larger in
    magnitude than ``MAX_ENTRY`` after scaling.
    """
    scaled = transform("embedding", lambda entry: entry.cast("double") * scale)
    valid_df = embeddings.filter(
        forall(scaled, lambda entry: F.abs(entry) <= MAX_ENTRY)
    )
    return valid_df.withColumn("vector", transform(scaled, lambda entry: floor(entry)))


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Fit the top ``components`` principal axes of the integer arrays in the ``vector`` column.

    Only vectors of the most common length are used, with ties going to the longest; the rest belong
    to a different embedding space. Zero-variance axes cannot be scaled and are dropped, so
    rank-deficient input can yield fewer axes, and an empty table or identical vectors yield none.
    Signs are normalised so that each axis's largest-magnitude entry is positive. Axes with equal
    variance form an arbitrary but deterministic orthonormal basis of their eigenspace.
    """
    num_rows, sums = _sums(vectors)
    if not sums:
        return Whitening(num_rows, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    covariance = (scaled_covariance(vectors, num_rows, sums) / num_rows**2).astype(
        float
    )
    variances, axes = (
        np.flip(arr, -1)[..., :components] for arr in np.linalg.eigh(covariance)
    )
    has_variance = (
        variances > variances.max(initial=0) * len(sums) * np.finfo(float).eps
    )
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    return Whitening(
        num_rows,
        sums,
        axes[:, has_variance],
        variances[has_variance],
        covariance.trace(),
    )


def scaled_covariance(
    vectors: DataFrame, num_rows: int, sums: tuple[int, ...]
) -> np.ndarray:
    """Return the covariance matrix times ``num_rows`` squared, as arbitrary-precision integers."""
    centre, remainder = _compute_centre(num_rows, sums)
    schema = "cell long, high decimal(38, 0), low decimal(38, 0)"
    valid_df = _filter_by_dimension(vectors, len(sums)).select("vector")
    partial_sums = frames.map_batches(
        valid_df, partial(_sums_of_squares, centre), schema
    )
    # One row per dimension and per pair of dimensions.
    totals = partial_sums.groupBy("cell").sum("high", "low").toArrow().sort_by("cell")
    high, low = (
        np.array([*map(int, col.to_pylist())], object) for col in totals.columns[1:]
    )
    squares = high * _BASE + low
    i, j = np.triu_indices(len(sums))
    variances = np.zeros((len(sums), len(sums)), object)
    centred_sums = np.where(i == j, remainder[i], remainder[i] + remainder[j])
    variances[i, j] = variances[j, i] = num_rows * squares - centred_sums**2
    diagonal = variances.diagonal()
    covariance = (variances - np.add.outer(diagonal, diagonal)) // 2
    np.fill_diagonal(covariance, diagonal)
    return covariance


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Filter to vectors of the model's dimension and add ``whitened`` and ``deviation`` columns.

    ``whitened`` has one coordinate per axis. ``deviation`` is the squared distance from the mean
    times ``model.rows`` squared: an exact integer, or null if it exceeds 38 digits.
    """
    schema = "whitened array<double>, deviation decimal(38, 0)"
    valid_df = _filter_by_dimension(vectors, len(model.sums))
    return frames.annotate_batches(
        valid_df, partial(_project, model), schema, F.col("vector")
    )


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity.

    Returns 0 if there are no rows or no axes.
    """
    schema = "one long, other long, total double"
    partial_sums = frames.map_batches(
        whitened.select("whitened"), _sum_cross_products, schema
    )
    i, j, totals = partial_sums.groupBy("one", "other").sum("total").toArrow().columns
    if len(totals) <= 1:
        return 0.0
    moments = np.zeros((max(i.to_pylist()) + 1,) * 2)
    moments[i.to_numpy(), j.to_numpy()] = totals.to_numpy()
    moments /= moments[0, 0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def component_report(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Fit and apply whitening, returning one row per vector and component.

    Returns:
        ``vec_id``, the 1-based ``component``, the vector count ``n``, the vector's ``deviation``
        (null if it overflows 64 bits), its ``whitened`` coordinate, the component's ``explained``
        variance ratio, and the overall ``identity_error``.
    """
    model = fit_whitening(vectors, components)
    whitened = whiten(vectors.select("vec_id", "vector"), model)
    variance_ratios = lit(model.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        lit(model.rows).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("col").alias("whitened"),
        variance_ratios[F.col("pos")].alias("explained"),
        lit(identity_error(whitened)).alias("identity_error"),
    )


def _sums(vectors: DataFrame) -> tuple[int, tuple[int, ...]]:
    """Return the count and per-dimension sums of the vectors with the most common length."""
    entries = vectors.select(size("vector").alias("width"), posexplode("vector"))
    by_dimension = entries.groupBy("width", "pos").agg(
        count("*").alias("rows"),
        F.sum(F.col("col").cast("decimal(28, 0)")).alias("total"),
    )
    totals = sort_array(collect_list(struct("pos", "total")))["total"].alias("sums")
    by_width = by_dimension.groupBy("rows", "width").agg(totals)
    most_common = by_width.orderBy(desc("rows"), desc("width")).first()
    return (
        (most_common.rows, tuple(map(int, most_common.sums)))
        if most_common
        else (0, ())
    )


def _filter_by_dimension(vectors: DataFrame, dim: int) -> DataFrame:
    return vectors.filter((size("vector") == dim) & lit(dim > 0))


def _compute_centre(
    num_rows: int, sums: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the floored mean and the remainder, which is the sum of the centred vectors."""
    exact_sums = np.array(sums, object)
    return (exact_sums // num_rows).astype(np.int64), exact_sums % num_rows


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _upcast_if_needed(values: np.ndarray, max_result: int) -> np.ndarray:
    """Upcast to arbitrary-precision Python integers if int64 could overflow."""
    return values if max_result < 2**63 else values.astype(object)


def _sums_of_squares(
    centre: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the upper triangle of centred squares: ``a**2`` on the diagonal, else ``(a + b)**2``."""
    dim = len(centre)
    totals = np.zeros(dim * (dim + 1) // 2, object)
    step = _ENTRIES_PER_BLOCK // dim + 1
    for batch in batches:
        centred = _to_matrix(batch["vector"]) - centre
        centred = _upcast_if_needed(
            centred, len(centred) * (2 * int(np.abs(centred).max())) ** 2
        )
        blocks = (
            centred[start : start + step].T.copy()
            for start in range(0, len(centred), step)
        )
        totals += sum(map(_upper_triangle_squares, blocks)).astype(object)
    high = pa.array(totals // _BASE, _EXACT)
    low = pa.array(totals % _BASE, _EXACT)
    yield pa.record_batch({"cell": np.arange(len(totals)), "high": high, "low": low})


def _upper_triangle_squares(dimensions: np.ndarray) -> np.ndarray:
    rows = []
    for i, dimension in enumerate(dimensions):
        terms = dimensions[i:] + dimension
        terms[0] = dimension
        rows.append(np.einsum("ij,ij->i", terms, terms))
    return np.concatenate(rows)


def _project(model: Whitening, lists: pa.Array) -> dict:
    centre, remainder = _compute_centre(model.rows, model.sums)
    centred = _to_matrix(lists) - centre
    remainder = remainder.astype(np.int64)
    whitened = (centred - remainder / model.rows) @ (
        model.axes / np.sqrt(model.variances)
    )
    max_result = len(centre) * (model.rows * (int(np.abs(centred).max()) + 1)) ** 2
    deviations = (
        (_upcast_if_needed(centred, max_result) * model.rows - remainder) ** 2
    ).sum(axis=1)
    offsets = np.arange(len(lists) + 1) * whitened.shape[1]
    return {
        "whitened": Ragged(whitened.ravel(), offsets).to_list(),
        "deviation": [
            value if value < _EXACT_LIMIT else None for value in deviations.tolist()
        ],
    }


def _sum_cross_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum all pairwise coordinate products, with a constant 1 prepended as coordinate 0."""
    blocks = (
        np.insert(_to_matrix(batch["whitened"]), 0, 1, axis=1) for batch in batches
    )
    totals = sum(block.T @ block for block in blocks)
    if np.ndim(totals):
        i, j = np.indices(totals.shape).reshape(2, -1)
        yield pa.record_batch({"one": i, "other": j, "total": totals.ravel()})
