"""Tests for input schema and settings validation."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import at, make_trip, write_tables
from tests.support import assert_same_rows, configured, collect_rows
from wardway import Settings, schemas
from wardway.plans import publishing
from wardway.sources.tables import read_table


@pytest.mark.parametrize(
    "table, column",
    [
        ("transport_events", "region_name"),
        ("dept_units", "unit"),
        ("unit_rules", "mri"),
    ],
)
def test_missing_column_raises_schema_error(spark, tmp_path, table, column):
    input_dir = write_tables(tmp_path, transport_events=make_trip(1))
    path = tmp_path / f"{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(
        schemas.SchemaError, match=f"{table} lacks the columns {column}"
    ):
        publishing.estimates_by_id(spark, input_dir)


@pytest.mark.parametrize(
    "wrong",
    [{"end": date(2017, 7, 1)}, {"min_trips": 0}, {"token": ""}, {"train_fraction": 1}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
