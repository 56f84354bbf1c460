"""Shard documents along a Hilbert curve to enable file skipping on any of its dimensions.

Each dimension is quantised by rank, which preserves order and reduces skew. Cells are ordered along
a Hilbert curve, and documents within a cell by a hash, so a hot cell can be split like any other
range of the curve. The layout is planned from metadata alone and materialized as two tables: the
byte offset of each cell and the row offset of each partition. The texts are then shuffled into
their partitions and written. They need an extra shuffle, to join with their cells, only if there
are too many non-empty cells to broadcast. Only built-in Spark functions are used.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    coalesce,
    col,
    expr,
    from_json,
    get,
    grouping_id,
    length,
    lit,
    octet_length,
    sequence,
    struct,
    substr,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from wardway import folders
from wardway.llm import frames
from wardway.operators.ordered import with_preceding_aggregate
from wardway.schemas import quoted
from wardway.session import materialize, scratch_scope, task_count

SHARDS, MANIFEST = "shards", "shard_manifest"
# The curve's state table grows with 4 ** dimensions.
MAX_DIMENSIONS = 6
# Limits the number of cut points, which become literals in the query plan.
MAX_BITS = 10


def document_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text length (0 if null) plus 8 for its id."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 8


def write_shards(
    docs: DataFrame,
    folder: str,
    num_shards: int,
    dimensions: Sequence[str],
    bits: int = 8,
    partition_bytes: int = 32 << 20,
) -> DataFrame:
    """Write ``docs`` in Hilbert order to ``folder/shards`` and return the written data.

    Adds ``curve_index``, a zero-based ``shard`` and a zero-based ``slot`` within the shard. Shard
    row counts differ by at most one. Each shard is a folder of files with up to about
    ``partition_bytes`` of text each, and ``folder/shard_manifest`` records each file's min and max
    in every dimension. Nulls sort first. Rows within a cell are ordered by a hash of id and text,
    and duplicate rows get adjacent slots. Fails if the folder already contains shards.

    Args:
        dimensions: Up to six columns of any orderable type.
        bits: Each dimension is quantised into ``2 ** bits`` cells.
    """
    if not (
        0 < len(dimensions) <= MAX_DIMENSIONS
        and 0 < bits <= MAX_BITS
        and num_shards > 0
    ):
        raise ValueError(
            f"use 1 to {MAX_DIMENSIONS} dimensions, 1 to {MAX_BITS} bits and at least one shard"
        )
    spark = docs.sparkSession
    path = folders.join(folder, SHARDS)
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    hash_col = frames.unused_name("tie")
    pos_col = frames.unused_name("position")
    docs = docs.withColumn(hash_col, xxhash64("doc_id", "text"))
    with scratch_scope(spark):
        meta_df = docs.select(*dimensions, hash_col, document_size()).toDF(
            *axes, hash_col, "size"
        )
        meta_df = materialize(meta_df)
        num_rows, num_bytes = meta_df.agg(
            F.count("*"), coalesce(F.sum("size"), lit(0))
        ).first()
        cuts = _cut_points(meta_df, axes, num_rows, bits)
        plan = meta_df.select(
            _curve_over(axes, cuts, bits).alias("curve_index"), hash_col, "size"
        )
        indexed = docs.withColumn("curve_index", _curve_over(dimensions, cuts, bits))
        tasks = task_count(spark, num_bytes, partition_bytes)
        shard_start = expr(f"(shard * {num_rows}L + {num_shards - 1}) div {num_shards}")
        sharded = (
            _with_global_positions(
                indexed, materialize(plan), hash_col, pos_col, tasks, num_bytes
            )
            .withColumn(
                "shard", expr(f"int({pos_col} * {num_shards} div {max(num_rows, 1)})")
            )
            .withColumn("slot", col(pos_col) - shard_start)
            .drop(hash_col, pos_col)
        )
        sharded.sortWithinPartitions("shard", "slot").write.parquet(
            path, partitionBy="shard"
        )
    shards_df = spark.read.schema(sharded.schema).parquet(path)
    _build_manifest(shards_df, dimensions).write.parquet(folders.join(folder, MANIFEST))
    return shards_df


def matching_files(
    spark: SparkSession, folder: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Return the manifest rows of files that may contain documents in the inclusive ``ranges``."""
    predicates = [
        (col("highest")[name] >= low) & (col("lowest")[name] <= high)
        for name, (low, high) in ranges.items()
    ]
    return reduce(
        DataFrame.where, predicates, spark.read.parquet(folders.join(folder, MANIFEST))
    )


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point whose coordinates have ``bits`` bits each."""
    corners = 1 << len(coords)
    transitions = from_json(lit(json.dumps(_state_table(len(coords)))), "array<int>")

    def descend(acc: Column, level: Column) -> Column:
        point = acc["point"]
        corner = sum(
            bit_get(point[axis], level) * (1 << axis) for axis in range(len(coords))
        )
        step = transitions[acc["state"] + corner]
        return _traversal_state(
            point, step - step % corners, acc["index"] * corners + step % corners
        )

    initial = _traversal_state(array(*coords), lit(0), lit(0).cast("long"))
    return aggregate(sequence(lit(bits - 1), lit(0)), initial, descend)["index"]


class _SortedArrayLiteral:
    """An array literal in ascending order, built from JSON-encoded elements."""

    def __init__(self, elements: Sequence[str], element_type: DataType):
        self.array = from_json(lit(f"[{','.join(elements)}]"), ArrayType(element_type))
        self._size = len(elements)

    def count_up_to(self, value: Column) -> Column:
        """Count the elements that are at most ``value`` by binary search. Returns 0 for null."""
        strides = [1 << power for power in range(self._size.bit_length(), -1, -1)]

        def advance(count: Column, stride: Column) -> Column:
            can_advance = get(self.array, count + stride - 1) <= value
            return when(can_advance, count + stride).otherwise(count)

        return aggregate(lit(strides), lit(0), advance)


def _traversal_state(point: Column, state: Column, index: Column) -> Column:
    return struct(point.alias("point"), state.alias("state"), index.alias("index"))


def _state_table(num_dims: int) -> list[int]:
    """Build the state transition table, following Hamilton's "Compact Hilbert Indices" (2006).

    A state is the corner at which the curve enters a cube and the axis along which it crosses it.
    Each (state, sub-cube) entry encodes the next state and the sub-cube's rank on the curve.
    """
    corners = 1 << num_dims
    gray_codes = [rank ^ rank >> 1 for rank in range(corners)]
    table = [0] * (corners * num_dims * corners)
    for state in range(corners * num_dims):
        entry, axis = divmod(state, num_dims)
        rotated = [
            (code << axis + 1 | code >> num_dims - axis - 1) % corners
            for code in gray_codes
        ]
        for rank in range(corners):
            odd_rank = rank - 1 + rank % 2
            flipped_axis = (odd_rank ^ odd_rank + 1).bit_length() - 1 if rank else 0
            next_entry = entry ^ rotated[max(rank - 1, 0) & ~1]
            next_state = next_entry * num_dims + (axis + flipped_axis + 1) % num_dims
            table[state * corners + (entry ^ rotated[rank])] = (
                next_state * corners + rank
            )
    return table


def _cut_points(
    meta_df: DataFrame, axes: Sequence[str], num_rows: int, bits: int
) -> list[tuple[_SortedArrayLiteral, Column]]:
    """Return the lower bounds and ids of the non-empty cells on each axis.

    Each value is assigned to the cell that contains the median rank of its rows.
    """
    counts = meta_df.groupingSets([[axis] for axis in axes], *axes).agg(
        grouping_id().alias("set"), F.count("*").alias("rows")
    )
    ranked = with_preceding_aggregate(counts, ["set"], axes, F.sum, "rows", "below")
    cell = expr(
        f"(coalesce(below, 0) + rows div 2) * {1 << bits} div {max(num_rows, 1)}"
    )
    min_values = [_json_text(F.min(axis)) for axis in axes]
    # Collects at most 2 ** bits rows per axis.
    cells = ranked.groupBy(cell, "set").agg(*min_values).drop("set").collect()
    cuts = []
    for i, axis in enumerate(axes, 1):
        bounds = sorted((row[0], row[i]) for row in cells if row[i] != "null")
        cell_ids = _SortedArrayLiteral(
            ["0", *(str(cell) for cell, _ in bounds)], LongType()
        )
        values = _SortedArrayLiteral(
            [value for _, value in bounds], meta_df.schema[axis].dataType
        )
        cuts.append((values, cell_ids.array))
    return cuts


def _curve_over(
    cols: Sequence[str], cuts: Sequence[tuple[_SortedArrayLiteral, Column]], bits: int
) -> Column:
    coords = [
        ids[values.count_up_to(col(name))] for name, (values, ids) in zip(cols, cuts)
    ]
    return hilbert_index(coords, bits)


def _with_global_positions(
    docs: DataFrame,
    plan: DataFrame,
    hash_col: str,
    pos_col: str,
    tasks: int,
    total_bytes: int,
) -> DataFrame:
    """Range-partition rows into ``tasks`` similarly sized partitions and add a global row index.

    ``plan`` has the ``curve_index``, tiebreaker ``hash_col`` and ``size`` of every document. Hashes
    are uniformly distributed, so a document's hash approximates its byte offset within its cell,
    which determines its partition.
    """
    offset, size, pid, row_offset = map(
        frames.unused_name, ("offset", "length", "run", "before")
    )
    sizes = plan.groupBy("curve_index").agg(F.sum("size").alias(size))
    cells = materialize(
        with_preceding_aggregate(
            sizes, [], ["curve_index"], F.sum, size, offset
        ).fillna(0)
    )
    offset_in_cell = (
        f"least(floor(({hash_col} / pow(2, 64) + 0.5d) * {size}), {size} - 1)"
    )
    partition_expr = expr(
        f"int(({offset} + {offset_in_cell}) div {total_bytes // tasks + 1})"
    )

    def with_partition_id(df: DataFrame) -> DataFrame:
        joined = frames.look_up(df, cells, ["curve_index"], [hash_col], "left")
        return joined.select(*map(quoted, df.columns), partition_expr.alias(pid))

    starts = with_preceding_aggregate(
        with_partition_id(plan).groupBy(pid).count(),
        [],
        [pid],
        F.sum,
        "count",
        row_offset,
    )
    starts = starts.select(pid, row_offset).fillna(0).repartitionById(tasks, col(pid))
    row_number = F.row_number().over(
        Window.partitionBy(pid).orderBy("curve_index", hash_col)
    )
    return (
        with_partition_id(docs)
        .repartitionById(tasks, col(pid))
        .join(starts.hint("shuffle_hash"), pid, "left")
        .withColumn(pos_col, col(row_offset) + row_number - 1)
        .drop(pid, row_offset)
    )


def _json_text(value: Column) -> Column:
    json_array = to_json(array(value))
    return substr(json_array, lit(2), length(json_array) - 2)


def _build_manifest(shards_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    file_path = shards_df.metadataColumn("_metadata")["file_path"].alias("file")
    return shards_df.groupBy(file_path, "shard").agg(
        F.count("*").alias("rows"),
        F.min("slot").alias("first_slot"),
        struct(*[F.min(name).alias(name) for name in dimensions]).alias("lowest"),
        struct(*[F.max(name).alias(name) for name in dimensions]).alias("highest"),
    )
