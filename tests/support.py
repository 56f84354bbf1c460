"""Test helpers for comparing results with each other and with reference SQL queries."""

import math
import os
from collections import namedtuple
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from wardway import build_session, schemas, statements
from wardway.sources import incremental

TABLE_NAMES = (*schemas.TABLES, "unit_rules")

# Disable AQE partition coalescing so that tiny inputs still span multiple partitions.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def local_session() -> SparkSession:
    """Create a small local session in a DST time zone to expose any session time zone dependence."""
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "3g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def configured(spark: SparkSession, config: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_config = {name: spark.conf.get(name) for name in config}
    for name, value in config.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_config.items():
            spark.conf.set(name, value)


def with_read_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Wrap ``df`` so that ``counter`` is incremented each time a row is read."""

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def fail_after_batch(batch: int) -> AbstractContextManager:
    """Inject a failure right after a job writes ``batch`` to its first table."""
    original_write = incremental._BatchFolders.write

    def write_then_fail(self, batch_no, df):
        original_write(self, batch_no, df)
        if batch_no == batch:
            raise RuntimeError("made-up power cut")

    return mock.patch.object(incremental._BatchFolders, "write", write_then_fail)


def sql_rows(
    connection: duckdb.DuckDBPyConnection, name: str, *replacements: tuple[str, str]
) -> list:
    """Apply text replacements to a named SQL query, run it and return its rows as named tuples."""
    sql = statements.load(name)
    for old, new in replacements:
        assert old in sql
        sql = sql.replace(old, new)
    relation = connection.sql(sql)
    return list(map(namedtuple("Result", relation.columns)._make, relation.fetchall()))


def data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect(
    input_dir: str | Path, event_filter: str = "true"
) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``input_dir``."""
    connection = duckdb.connect(config={"threads": 4})
    for name in TABLE_NAMES:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            condition = event_filter if name == "transport_events" else "true"
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{files}' WHERE {condition}"
            )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and allowing a floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` has the same columns, types and rows as a SQL query, ignoring row order."""
    actual, expected = df.toArrow(), pa.table(connection.sql(sql).arrow())
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].equals(expected[name]), name
    for name in float_cols:
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-9, err_msg=name
        )
        assert actual[name].null_count == expected[name].null_count, name


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: Sequence) -> list[str]:
    return [
        f"{value:.5f}" if isinstance(value, (int, float)) else repr(value)
        for value in row
    ]
