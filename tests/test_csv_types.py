"""Tests for CSV schema inference, which uses every record to determine column types."""

import csv
import gzip
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.support import assert_same_rows, configured, collect_rows
from wardway import cli

# Column name -> (raw CSV fields, inferred type, parsed values).
CASES = {
    "no_values": (["NA", " ", "\tNA "], "boolean", [None] * 3),
    "flags": (["tRuE", "F", " T"], "boolean", [True, False, True]),
    "ids": ([" 1000000000002 ", "NA", "+7"], "bigint", [1000000000002, None, 7]),
    "zero_and_one": (["0", "1", "-0"], "bigint", [0, 1, 0]),
    "widest": (
        [str(2**63 - 1), str(-(2**63)), ""],
        "bigint",
        [2**63 - 1, -(2**63), None],
    ),
    "too_wide": ([str(2**63), "1", "2"], "double", [2.0**63, 1.0, 2.0]),
    "decimals": (["0.5", "-.25", "3."], "double", [0.5, -0.25, 3.0]),
    "exponents": (["1e3", "2.5E-01", "4"], "double", [1000.0, 0.25, 4.0]),
    "days": (
        ["2020-02-29", "1500-03-01", ""],
        "date",
        [date(2020, 2, 29), date(1500, 3, 1), None],
    ),
    "times": (
        ["2018-03-11 02:30:00", "2018-01-01 23:59:59.000120", "NA"],
        "timestamp_ntz",
        [datetime(2018, 3, 11, 2, 30), datetime(2018, 1, 1, 23, 59, 59, 120), None],
    ),
}
# Columns where a single value forces a fallback to the string type.
TEXTS = {
    "lower_letter": ["t", "F", "true"],
    "flag_and_number": ["T", "1", "0"],
    "zero_padded": ["007", "12", "13"],
    "padded_decimal": ["-01.5", "1.5", "2"],
    "named_numbers": ["NaN", "Infinity", "1"],
    "suffixed": ["1d", "1", "2"],
    "other_digits": ["١٢", "1", "2"],
    "number_and_break": ["1\n", "1", "2"],
    "no_such_day": ["2019-02-29", "2020-01-01", "2020-01-02"],
    "short_day": ["2020-1-1", "2020-01-01", "2020-01-02"],
    "no_such_time": [
        "2020-01-01 24:00:00",
        "2020-01-01 10:00:00",
        "2020-01-01 10:00:01",
    ],
    "leap_second": [
        "2016-12-31 23:59:60",
        "2020-01-01 10:00:00",
        "2020-01-01 10:00:01",
    ],
    "day_and_time": ["2020-01-01", "2020-01-01 10:00:00", "2020-01-01 10:00:01"],
    "not_missing": ["na", "N/A", "NULL"],
}


def write_csv(path, header, records, **dialect):
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, **{"lineterminator": "\n", **dialect}).writerows(
            [header, *records]
        )
    return path


def test_report_computes_column_stats_on_typed_values(spark, tmp_path):
    records = [
        ("9", "1.0", "T", "2018-03-11 02:30:00.5", "\uff5e"),
        ("+9", "1e0", "true", "2018-03-11 02:30:00.500", "🙂"),
        ("10", "-0.0", "F", "2018-12-01 00:00:00", "Z"),
        ("NA", "0", "", "NA", "a"),
    ]
    path = write_csv(
        tmp_path / "in.csv", ["n", "x", "flag", "time", "text"], records * 2
    )
    command_line = f"load_csv_export --path {path} --name t --output-dir {tmp_path} --save {tmp_path}"
    cli.main(command_line.split())
    report = pq.read_table(tmp_path / "load_csv_export_result").to_pylist()
    time_range = "2018-03-11 02:30:00.500000", "2018-12-01 00:00:00.000000"
    assert sorted(tuple(row.values()) for row in report) == [
        ("t", "flag", "boolean", 8, 2, 2, None, None),
        ("t", "n", "bigint", 8, 2, 2, "9", "10"),
        ("t", "text", "string", 8, 0, 4, "Z", "🙂"),
        ("t", "time", "timestamp_ntz", 8, 2, 2, *time_range),
        ("t", "x", "double", 8, 0, 2, None, None),
    ]
    assert pq.read_table(tmp_path / "typed/t")["n"].to_pylist() == [9, 9, 10, None] * 2
