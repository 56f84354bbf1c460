"""Per-batch min/max statistics (extents) on ids and times, used for data skipping in lookups."""

from bisect import bisect_left
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType, TimestampNTZType

# Span name -> SQL expressions for a row's lower and upper bounds.
Spans = Mapping[str, tuple[str, str]]
# Span name -> (min ordinal, max ordinal, has nulls) across all rows.
Extent = Mapping[str, Sequence]

# Approximate number of range buckets per column used to summarize lookup keys.
KEY_RANGES = 4096


def column_spans(schema: StructType, columns: Sequence[str]) -> Spans:
    """Return a single-value span for each integer, date or timestamp_ntz column in ``columns``."""
    range_types = (IntegralType, DateType, TimestampNTZType)
    return {
        name: (name, name)
        for name in columns
        if isinstance(schema[name].dataType, range_types)
    }


def compute_extent(df: DataFrame, spans: Spans) -> Extent:
    """Compute min, max and null statistics per span. Both bounds are None if it has no values."""
    stats_exprs = [
        f"struct(min({_ordinal_sql(df, low)}), max({_ordinal_sql(df, high)}), any(({low}) IS NULL))"
        for low, high in spans.values()
    ]
    return dict(zip(spans, map(list, df.selectExpr(*stats_exprs).first())))


def find_overlapping_extents(
    keys_df: DataFrame, extents: Mapping[int, Extent]
) -> list[int]:
    """Return the ids of the batches whose extents overlap ``keys_df`` in every key column.

    Keys are bucketed into many narrow ranges instead of one min/max range, so a late-arriving key
    among recent ones selects its own batches without selecting all those in between.
    """

    def build_bucket_sql(name: str) -> str:
        bounds = [
            b for extent in extents.values() for b in extent[name][:2] if b is not None
        ]
        low = min(bounds, default=0)
        high = max(bounds, default=0)
        ordinal = _ordinal_sql(keys_df, name)
        bucket_width = (high - low) // KEY_RANGES + 1
        side = f"int({ordinal} > {high}L) - int({ordinal} < {low}L)"
        bucket = f"IF({side} = 0, {ordinal} div {bucket_width}L, NULL)"
        return f"struct('{name}' AS name, {side} AS side, {bucket} AS cell, {ordinal} AS position)"

    buckets_df = keys_df.selectExpr(
        f"inline(array({', '.join(map(build_bucket_sql, keys_df.columns))}))"
    )
    ranges = {name: [] for name in keys_df.columns}
    columns_with_nulls = set()
    stats_df = buckets_df.groupBy("name", "side", "cell").agg(
        F.max("position"), F.min("position")
    )
    for name, side, _, bucket_max, bucket_min in stats_df.collect():
        if side is None:
            columns_with_nulls.add(name)
        else:
            ranges[name].append((bucket_max, bucket_min))
    ranges = {name: sorted(column_ranges) for name, column_ranges in ranges.items()}

    def overlaps_keys(
        name: str, low: int | None, high: int | None, has_null: bool | None
    ) -> bool:
        if has_null and name in columns_with_nulls:
            return True
        if low is None:
            return False
        index = bisect_left(ranges[name], (low,))
        return index < len(ranges[name]) and ranges[name][index][1] <= high

    return [
        batch
        for batch, extent in extents.items()
        if all(overlaps_keys(name, *extent[name]) for name in ranges)
    ]


def _ordinal_sql(df: DataFrame, expr: str) -> str:
    """Return SQL that maps ``expr`` to a monotonically non-decreasing integer."""
    if isinstance(df.selectExpr(expr).schema[0].dataType, IntegralType):
        return f"bigint({expr})"
    return f"bigint(unix_date(date({expr})))"
