"""Tests for loading CSV files with different headers into one table, matching columns by name."""

import csv
import gzip
import io
import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, configured, collect_rows
from wardway import cli
from wardway.schemas import SchemaError
from wardway.sources.tables import Inputs, read_table


def test_reads_sample_location_files_as_mixed_csv_source(spark, sample, tmp_path):
    expected = []
    for index, file in enumerate(
        pq.read_table(f"{sample}/hierarchy_files.parquet").to_pylist()
    ):
        text = io.StringIO(
            file["file_text"].removeprefix("\ufeff").replace("\r\n", "\n")
        )
        header, *records = [*filter(None, csv.reader(text, skipinitialspace=True))] or [
            []
        ]
        columns, required_cols = [name.strip().lower() for name in header], (
            "loc_descr",
            "dept_descr",
        )
        if set(required_cols) <= set(columns):
            (tmp_path / f"{index}.csv").write_bytes(file["file_text"].encode())
            for record in records:
                values = [
                    dict(zip(columns, record)).get(name, "").strip(" \t")
                    for name in required_cols
                ]
                expected.append(
                    [None if value in ("", "NA") else value for value in values]
                )
    inputs = Inputs(
        tables=dict([cli.parse_source(f"location_hierarchy=mixed-csv:{tmp_path}")])
    )
    assert len(expected) > 100
    assert_same_rows(
        collect_rows(read_table(spark, inputs, "location_hierarchy")), expected
    )
