"""Row numbers, lead/lag and running aggregates that stay parallel on skewed groups.

A standard window sorts each group in a single task. These operators instead range-partition on both
the grouping and ordering columns to get similarly sized partitions, and carry over only the state
each partition needs from the preceding ones. The sort key must be unique within a group.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    max_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from wardway.operators.relational import lookup_join, create_local_df
from wardway.session import materialize

ROWS_PER_BLOCK = 100_000


def with_row_number(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based global row number ordered by ``order_cols``."""
    partitioned = _range_partition(df, order_cols)
    # Safe to collect: at most one row per shuffle partition.
    stats = partitioned.groupBy("_slice").agg(F.min("_serial"), count("*")).collect()
    offsets = [0] * (1 + max((partition_id for partition_id, _, _ in stats), default=0))
    position = 1
    for partition_id, first_serial, row_count in sorted(stats):
        offsets[partition_id] = position - first_serial
        position += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slice]")
    return partitioned.withColumn(output_col, col("_serial") + offset).drop(
        "_slice", "_serial"
    )


def with_lead_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    max_offset: int,
    build_cols: Callable[[WindowSpec], Mapping[str, Column]],
    block_size: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the ``lead``/``lag`` columns from ``build_cols``, with offsets up to ``max_offset``.

    Each window covers a block of consecutive rows, padded on both sides with copies of the adjacent
    ``max_offset`` rows. The padding rows are dropped afterwards.
    """
    position = col("_position")

    def block_id(row_number: Column) -> Column:
        return floor(row_number / block_size)

    padded = with_row_number(df, [*group_cols, *order_cols], "_position").withColumn(
        "_block",
        explode(
            sequence(block_id(position - max_offset), block_id(position + max_offset))
        ),
    )
    derived = padded.withColumns(
        build_cols(Window.partitionBy("_block", *group_cols).orderBy(position))
    )
    return derived.filter(col("_block") == block_id(position)).drop(
        "_block", "_position"
    )


def with_preceding_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    agg_func: Callable[[Column | str], Column],
    value_col: Column | str,
    output_col: str,
) -> DataFrame:
    """Add a running aggregate of ``value_col`` within each group, excluding the current row.

    ``agg_func`` must be ``F.sum``, ``F.min`` or ``F.max``. The result is null if there is no
    preceding non-null value.
    """
    partitioned = _range_partition(df, [*group_cols, *order_cols])
    merge_columns, merge_values = _MERGE_FUNCTIONS[agg_func]
    partials = partitioned.groupBy("_slice", *group_cols).agg(
        agg_func(value_col).alias("_carried"), F.max("_serial").alias("_serial")
    )
    # Only a partition's last group can continue into the next, so collect one row per partition.
    last_group = max_by(struct(*group_cols, "_carried"), "_serial")
    last_partials = sorted(partials.groupBy("_slice").agg(last_group).collect())
    carry_rows, running_by_key = [], {}
    for (_, partial), (next_partition_id, _) in pairwise(last_partials):
        key = partial[:-1]
        non_null = [
            value
            for value in (running_by_key.get(key), partial[-1])
            if value is not None
        ]
        running_by_key[key] = merge_values(non_null) if non_null else None
        carry_rows.append((next_partition_id, *key, running_by_key[key]))

    window = Window.partitionBy("_slice", *group_cols).orderBy("_serial")
    local_agg = agg_func(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = create_local_df(
        df.sparkSession, carry_rows, partials.drop("_serial").schema
    )
    return (
        lookup_join(
            partitioned.withColumn("_local", local_agg),
            carry_df,
            ["_slice", *group_cols],
        )
        .withColumn(output_col, merge_columns(col("_carried"), col("_local")))
        .drop("_slice", "_serial", "_carried", "_local")
    )


def exact_quantiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles per group, interpolating at position q(n - 1) and ignoring nulls.

    ``counts`` must be materialized and hold the frequency (``count_col``) of each distinct
    ``value_col`` per group. Spark's ``percentile`` would collect a group's values in a single task.
    This instead ranks them across range partitions and computes each quantile from the one or two
    values at its position.
    """
    counts = counts.filter(col(value_col).isNotNull())
    sizes = counts.groupBy(*group_cols).agg(F.sum(count_col).alias("_size"))
    ranked = with_preceding_aggregate(
        counts, group_cols, [value_col], F.sum, count_col, "_below"
    ).fillna({"_below": 0})
    ranked = (
        lookup_join(ranked, sizes, group_cols)
        if group_cols
        else ranked.withColumn("_size", sizes.scalar())
    )

    def value_at(rank: Column) -> Column:
        offset = rank - col("_below")
        return F.max(when((offset >= 0) & (offset < col(count_col)), col(value_col)))

    def quantile(probability: float) -> Column:
        position = (col("_size") - 1) * float(probability)
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return low + (high - low) * F.max(position - floor(position))

    return ranked.groupBy(*group_cols).agg(
        *[quantile(q).alias(name) for name, q in quantiles.items()]
    )


def _range_partition(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort, adding a partition ID (``_slice``) and a row ID (``_serial``).

    Row IDs are consecutive within a partition. Partition boundaries are sampled, so the result is
    materialized to keep them stable for downstream steps.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    id_cols = {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return materialize(sorted_df.withColumns(id_cols))


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


# Maps each aggregate to the functions that merge its partial results: (Columns, Python values).
_MERGE_FUNCTIONS = {
    F.sum: (_null_safe_add, sum),
    F.min: (least, min),
    F.max: (greatest, max),
}
