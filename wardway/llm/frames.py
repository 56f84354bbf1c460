"""DataFrame utilities shared by the corpus operators."""

import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardway.llm.texts import BLOCK_BYTES, text_blocks
from wardway.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

# Composite key that identifies documents even when ids are null or reused.
DOCUMENT_KEY = ("doc_id", "text_hash")

# About 60 MB for rows with two ids and a flag.
MOST_BROADCAST_ROWS = 1_000_000

# Keys with at most this many rows are not worth salting.
LEAST_PART_ROWS = 1000
_PARTS_PER_TASK = 16

# Deletes each step's shuffle files as soon as its result is materialized.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Kernel = Callable[[pa.Array], Mapping[str, Sequence]]


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> list[Column]:
    """Return the expressions that compute ``DOCUMENT_KEY`` for a table of documents."""
    return [document_id(), xxhash64("text").alias("text_hash")]


def unused_name(label: str) -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"{label}_{uuid.uuid4().hex}"


def with_fields(rows: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Compute a struct once per row and add the named fields as columns."""
    temp_col = unused_name("record")
    fields = {name: col(temp_col)[name] for name in names}
    return rows.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def annotate(
    docs: DataFrame,
    kernel: Kernel,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    source: Column | None = None,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``kernel`` to one block of texts at a time.

    Only the text is sent to the Python workers, or ``source`` if given: another text column, or a
    struct whose first field is text. The kernel is broadcast along with any model it references;
    the caller is responsible for limiting the model's size.
    """

    def split_into_blocks(batch: pa.Array) -> Iterator[pa.Array]:
        texts = batch.flatten()[0] if pa.types.is_struct(batch.type) else batch
        return (batch[block] for block in text_blocks(texts, block_bytes))

    source = sanitized_text() if source is None else source
    return annotate_batches(docs, kernel, schema, source, split_into_blocks)


def annotate_batches(
    rows: DataFrame,
    kernel: Kernel,
    schema: str,
    source: Column,
    split: Callable | None = None,
) -> DataFrame:
    """Like ``annotate``, but for any column type, per Arrow batch or per block from ``split``."""
    _limit_arrow_batch_size(rows.sparkSession)
    kernel_bc = broadcast_with_code(rows.sparkSession, kernel)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def annotate_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in split(batch) if split else [batch]:
                yield pa.record_batch(
                    kernel_bc.value(block), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return with_fields(
        rows, annotate_blocks.asNondeterministic()(source), return_type.names
    )


def map_batches(rows: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run ``mapInArrow`` with a limited batch size, for rows that may be large."""
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def join_on_document_key(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join ``annotations``, which must have at most one row per ``DOCUMENT_KEY``."""
    aliases = {name: unused_name(name) for name in annotations.columns}
    doc_id, text_hash = document_key()
    cond = doc_id.eqNullSafe(col(aliases["doc_id"])) & (
        text_hash == col(aliases["text_hash"])
    )
    new_cols = {
        name: col(alias) for name, alias in aliases.items() if name not in DOCUMENT_KEY
    }
    joined = docs.join(annotations.toDF(*aliases.values()), cond, "left")
    return joined.withColumns(new_cols).drop(*aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width rows if it is small enough.

    The other side of the join is the corpus, so avoiding a shuffle pays off well beyond Spark's
    default broadcast threshold.
    """
    return broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else df


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a materialized fixed-width table by broadcast if small, else with ``salted_join``."""
    if lookup.count() <= MOST_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), on, how)
    return salted_join(rows, lookup, on, spread_by, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    spread_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join with hot keys salted by a hash of the ``spread_by`` columns to mitigate skew.

    A key is hot if its rows exceed one salt bucket, sized so that ``_PARTS_PER_TASK`` buckets make
    up an average task. The hot keys, which are broadcast, are therefore fewer than the buckets.
    Pass ``counts`` to reuse a precomputed row ``count`` per join key.
    """
    counts = materialize(rows.groupBy(*on).count()) if counts is None else counts
    total_rows, max_count = counts.agg(F.sum("count"), F.max("count")).first()
    target_rows = (total_rows or 0) // (
        _PARTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    )
    rows_per_salt = max(target_rows, LEAST_PART_ROWS)
    if (max_count or 0) <= rows_per_salt:
        return rows.join(lookup, on, how)
    n_salts_col = unused_name("parts")
    salt = unused_name("part")
    hot = counts.select(*on, ceil(col("count") / rows_per_salt).alias(n_salts_col))
    hot = broadcast(hot.where(col(n_salts_col) > 1))
    n_salts = coalesce(n_salts_col, lit(1))
    salted = rows.join(hot, on, "left").withColumn(
        salt, pmod(xxhash64(*spread_by), n_salts)
    )
    all_salts = explode(sequence(lit(0), n_salts - 1))
    replicated = lookup.join(hot, on, "left").withColumn(salt, all_salts)
    return (
        salted.drop(n_salts_col)
        .join(replicated.drop(n_salts_col), [*on, salt], how)
        .drop(salt)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sample_classes(rows: DataFrame, label: str, most: int) -> DataFrame:
    """Take a stratified sample: the ``most`` distinct rows with the smallest hashes per ``label``.

    Intended for narrow rows. A class within that limit is returned in full, regardless of
    duplicates. Larger classes are downsampled to about twice the limit before ranking to avoid
    skewed tasks.
    """
    distinct = materialize(rows.distinct())
    class_sizes = materialize(distinct.groupBy(label).agg(count("*").alias("_size")))
    row_hash = xxhash64(*rows.columns)
    with_sizes = look_up(distinct, class_sizes, [label], rows.columns)
    sampled = with_sizes.where(
        (row_hash / 2.0**64 + 0.5) * col("_size") <= 2 * most + 100
    )
    rank = row_number().over(Window.partitionBy(label).orderBy(row_hash))
    return (
        sampled.withColumn("_place", rank)
        .where(f"_place <= {most}")
        .select(rows.columns)
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its code. Each Python worker deserializes it once and caches it."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a size is already set.

    Spark's default of 64 MB would be buffered several times, in the JVM and in each Python worker.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


@dataclass
class _PickleByValue:
    """Wrapper that serializes its value with cloudpickle.

    Broadcasts use plain pickle, which would require this package on the executors.
    """

    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
