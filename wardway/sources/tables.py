"""Resolve and read the source of each input table."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardway import folders, schemas


class Reader(Protocol):
    """Interface for non-Parquet sources; see ``wardway.sources.readers``."""

    def load(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Load the source as a DataFrame. ``schema`` supplies the types for untyped formats."""


@dataclass(frozen=True)
class Inputs:
    """Input table locations. Jobs also accept a folder path instead.

    Attributes:
        folder: Folder containing ``<table>.parquet`` for every table not listed in ``tables``.
        tables: Mapping from table name to a Parquet path or a ``Reader``.
        trip_store: Output folder of the ``store_trips`` job. If set, jobs read id-based trips
            from it instead of rebuilding them from the event log.
    """

    folder: str | None = None
    tables: Mapping[str, str | Reader] = field(default_factory=dict)
    trip_store: str | None = None


def resolve_source(inputs: Inputs | str, table: str) -> str | Reader:
    """Return the Parquet path or reader for a table."""
    if not isinstance(inputs, Inputs):
        inputs = Inputs(str(inputs))
    if table in inputs.tables:
        source = inputs.tables[table]
        return os.fspath(source) if isinstance(source, os.PathLike) else source
    if inputs.folder is None:
        raise LookupError(f"no source was given for the table {table}")
    return folders.join(inputs.folder, f"{table}.parquet")


def read_table(spark: SparkSession, inputs: Inputs | str, table: str) -> DataFrame:
    """Read a table with its declared schema, raising if the source is missing a column."""
    schema = schemas.TABLES[table]
    return schemas.conform_to_schema(
        _load_source(spark, resolve_source(inputs, table), schema), schema, table
    )


def fingerprint(spark: SparkSession, inputs: Inputs | str, table: str) -> str | None:
    """Return a fingerprint for change detection, or None if the table has no configured source.

    Parquet sources need only a file listing. Other sources require a full scan.
    """
    try:
        source = resolve_source(inputs, table)
    except LookupError:
        return None
    if isinstance(source, str):
        return f"files {folders.listing_digest(spark, source)}"
    checksum_sql = "sum(CAST(xxhash64(*) AS decimal(38, 0)))"
    return (
        f"rows {read_table(spark, inputs, table).selectExpr(checksum_sql).first()[0]}"
    )


def read_rule_matrix(
    spark: SparkSession, inputs: Inputs | str, units: Sequence[str]
) -> DataFrame:
    """Read ``unit_rules``, requiring a column for each of ``units`` and allowing extra columns."""
    required_schema = schemas.rule_matrix(units)
    matrix_df = _load_source(
        spark, resolve_source(inputs, "unit_rules"), required_schema
    )
    required_columns = {name.lower() for name in required_schema.names}
    extra_columns = [
        name for name in matrix_df.columns if name.lower() not in required_columns
    ]
    return schemas.conform_to_schema(
        matrix_df, schemas.rule_matrix([*units, *extra_columns]), "unit_rules"
    )


def _load_source(
    spark: SparkSession, source: str | Reader, schema: StructType
) -> DataFrame:
    return (
        spark.read.parquet(source)
        if isinstance(source, str)
        else source.load(spark, schema)
    )
