"""General-purpose joins and row generators.

No DataFrame is broadcast without a size check. Most joins rely on Spark's own check of the stored
or measured size. Above the broadcast threshold Spark shuffles instead, and adaptive query execution
(AQE) splits skewed partitions.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardway.operators.grouping import reduce_by
from wardway.schemas import to_nullable_struct
from wardway.session import materialize, task_count

COPIES_PER_CHUNK = 10_000
COPIES_PER_TASK = 1_000_000
NUM_SALTS = 16
# 16 MB of 64-bit IDs.
MAX_BROADCAST_IDS = 2_000_000


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by ``keys`` and compute the named ``measures``, both given as SQL expressions."""
    agg_exprs = [expr(f"{sql} AS {name}") for name, sql in measures.items()]
    return rows.groupBy(*map(expr, keys)).agg(*agg_exprs)


def distinct_rows(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate wide rows as one struct, which Spark groups much faster than many string columns.

    ``keys`` are columns shared by similar rows. If given, the rows are counted first and then
    deduplicated in tasks of bounded size.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.selectExpr(*keys, "struct(*) AS whole").distinct().select("whole.*")

    return reduce_by(rows, keys, deduplicate) if keys else deduplicate(rows)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str] | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup`` to ``rows`` using null-safe equality.

    The join keys are ``on``, defaulting to all shared column names. Duplicate keys in the lookup
    produce one output row per match.
    """
    join_keys = on or [name for name in rows.columns if name in lookup.columns]
    key_aliases = {name: f"_lookup_{name}" for name in join_keys}
    renamed = lookup.toDF(*[key_aliases.get(name, name) for name in lookup.columns])
    condition = " AND ".join(
        f"{name} <=> {alias}" for name, alias in key_aliases.items()
    )
    return rows.join(renamed, expr(condition), how).drop(*key_aliases.values())


def join_both_ends(
    rows: DataFrame, lookup: DataFrame, key: str, lookup_key: str
) -> DataFrame:
    """Left-join ``lookup`` on the origin and again on the destination, using null-safe equality.

    ``key`` is a template for the join column in ``rows``, where ``{end}`` is replaced by 'from' or
    'to'. The lookup's other columns are prefixed with ``from_`` and ``to_``.
    """
    for end in ("from", "to"):
        names = [
            "_key" if name == lookup_key else f"{end}_{name}" for name in lookup.columns
        ]
        condition = expr(f"{key.format(end=end)} <=> _key")
        rows = rows.join(lookup.toDF(*names), condition, "left").drop("_key")
    return rows


def repeat_rows(
    rows: DataFrame, count_col: str, index_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a 0-based ``index_col``.

    ``rows`` must be materialized. Large counts are split into chunks, which are repartitioned
    across tasks before being exploded.
    """
    chunks = rows.where(f"{count_col} > 0").selectExpr(
        "*", f"explode(sequence(0, {count_col} - 1, {chunk:d})) AS _first"
    )
    num_tasks = task_count(
        rows.sparkSession, rows.agg(F.sum(count_col)).first()[0], COPIES_PER_TASK
    )
    return chunks.repartition(num_tasks, *chunks.columns).selectExpr(
        f"* EXCEPT (_first, {count_col})",
        f"explode(sequence(_first, least(_first + {chunk:d}, {count_col}) - 1)) AS {index_col}",
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: str,
    spread_by: str,
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Inner-join on a salted key, deriving the salt from the ``spread_by`` column of ``rows``.

    Use this when the join's output is skewed but its inputs are not, which AQE cannot detect.
    ``other`` is replicated once per salt and materialized so that Spark knows its actual size.
    """
    salted = rows.selectExpr("*", f"pmod(hash({spread_by}), {num_salts:d}) AS _salt")
    replicated = other.selectExpr(
        "*", f"explode(sequence(0, {num_salts - 1:d})) AS _salt"
    )
    return salted.join(materialize(replicated), [on, "_salt"]).drop("_salt")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a null-safe semi-join on all columns of ``keys``, which must be materialized."""
    in_range, _ = _key_range_filter_and_count(keys)
    return lookup_join(rows.where(in_range), keys.distinct(), keys.columns, "left_semi")


def prefilter_by_ids(
    rows: DataFrame, ids: DataFrame, max_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Prefilter without a shuffle, keeping all rows that match ``ids`` and possibly some others.

    Use this before an aggregation that is correct with or without the extra rows. A shuffle
    semi-join at that point would send all rows of a hot key to one task before they are reduced.
    """
    in_range, num_ids = _key_range_filter_and_count(ids)
    rows = rows.where(in_range)
    return (
        rows.join(broadcast(ids), ids.columns, "left_semi")
        if num_ids <= max_ids
        else rows
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows (e.g. fitted parameters) without a Python worker."""
    schema = to_nullable_struct(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _key_range_filter_and_count(keys: DataFrame) -> tuple[Column, int]:
    """Return a min/max range predicate over all key columns, and the number of keys.

    Unlike a join, the predicate is pushed down to the scan, which skips files for older requests
    or days.
    """
    bounds_exprs = [
        f"struct(string(min({name})), string(max({name})), any({name} IS NULL))"
        for name in keys.columns
    ]
    num_keys, *bounds = keys.selectExpr("count(*)", *bounds_exprs).first()
    in_range = lit(True)
    for field, (low, high, has_null) in zip(keys.schema, bounds):
        key_col = col(field.name)
        between = key_col.between(
            lit(low).cast(field.dataType), lit(high).cast(field.dataType)
        )
        in_range &= between | key_col.isNull() if has_null else between
    return in_range, num_keys
