"""Tests for transit-time estimates and the jobs that publish them."""

import csv
import math
from dataclasses import replace
from datetime import date
from functools import partial

import duckdb
import pytest

from tests.builders import (
    LOOKUPS,
    make_snapshot,
    at,
    make_event,
    make_file_rows,
    make_trip,
    make_workbook,
    write_tables,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, sql_rows
from wardway import BY_ID
from wardway.operators import estimates, pairs
from wardway.operators.relational import create_local_df
from wardway.plans import publishing
from wardway.sources import sinks

INF = math.inf
JUNE, JULY, AUGUST = (date(2018, month, 1) for month in (6, 7, 8))

# Origin, destination, trip count and mean duration in minutes.
HISTORY = [
    (1, 2, 5, 10.0),
    (2, 1, 5, 6.0),
    (2, 3, 5, 4.0),
    (1, 3, 5, 20.0),
    (3, 4, 6, 2.25),
    (1, 4, 4, 3.0),
    (3, 3, 5, 7.0),
    (5, 6, 5, 9.0),
    (1, 7, 1, 5.0),
]


def make_five_trips(route, completed, id_offset=0):
    order_ids = range(id_offset + 10 * route[0], id_offset + 10 * route[0] + 5)
    return [
        row
        for order_id in order_ids
        for row in make_trip(order_id, completed=completed, route=route)
    ]


def read_csv_records(directory):
    for part_file in sorted(directory.glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            yield from csv.DictReader(csv_file)


def part_names(directory):
    return sorted(path.name for path in directory.rglob("part-*"))


def expected_estimates(duck, run_date):
    date_filter = f">= '{run_date.replace(year=run_date.year - 1)}' AND transport_date < '{run_date}'"
    replacement = (">= '2017-07-01' AND transport_date < '2018-07-01'", date_filter)
    return [
        (*row[:3], row.method, row.estimate)
        for row in sql_rows(duck, "pair_estimates", replacement)
    ]


@pytest.fixture
def history(spark):
    return create_local_df(
        spark, HISTORY, "from_dept int, to_dept int, trips bigint, avg_time double"
    )


def test_estimates_prefer_history_then_constant_then_shortest_path(history):
    estimates_df = estimates.estimate_pairs(history, BY_ID)
    expected = [
        [22.5, 10, 20, 12.2, INF, INF],
        [6, 22.5, 4, 6.2, INF, INF],
        [10, 4, 7, 2.2, INF, INF],
        [12.2, 6.2, 2.2, 22.5, INF, INF],
        [INF, INF, INF, INF, 22.5, 9],
        [INF, INF, INF, INF, 9, 22.5],
    ]
    assert [row[-1] for row in sorted(collect_rows(estimates_df))] == [
        cell for row in expected for cell in row
    ]
    assert_same_rows(collect_rows(estimates.path_error(estimates_df)), [(7, 2, 0.45)])
    assert_same_rows(
        collect_rows(pairs.history_coverage(history, BY_ID)), [(41, 9, 7, 36, 36 / 41)]
    )


def test_directed_paths_do_not_use_reverse_edges(history):
    estimates_df = estimates.estimate_pairs(history, replace(BY_ID, directed=True))
    actual = {row[:2]: row[-2:] for row in collect_rows(estimates_df)}
    assert (actual[1, 4], actual[3, 1]) == (("path", 16.2), ("unreachable", INF))


def test_csv_export_preserves_special_characters_and_overwrites_only_its_run_date(
    spark, tmp_path
):
    names = [' Bay "A", left ', "two\r\nlines\\", "", None]
    units = [
        unit | {"dept_name": name} for unit, name in zip(LOOKUPS["dept_units"], names)
    ]
    events = make_five_trips((1, 2), "10:12:30") + make_five_trips((3, 4), "11:40")
    input_dir = write_tables(tmp_path / "in", transport_events=events, dept_units=units)
    june_dir, july_dir = (
        tmp_path / f"predicted_transit_times {day}.csv" for day in (JUNE, JULY)
    )

    publishing.estimates_by_id(spark, input_dir, output_dir=tmp_path, run_date=JUNE)
    june_files = part_names(june_dir)
    july_dir.mkdir()
    (july_dir / "part-left-by-a-stopped-run.csv").write_text("from_dept\n1\n")
    actual = collect_rows(
        publishing.estimates_csv_export(spark, input_dir, output_dir=tmp_path)
    )

    assert part_names(june_dir) == june_files
    assert sorted(actual) == sorted(
        tuple(record.values()) for record in read_csv_records(july_dir)
    )
    assert len(actual) == 16
    assert {row[:4] for row in actual} >= {
        ("101", "102", "12.5", names[0]),
        ("102", "103", "Inf", names[1]),
        ("103", "104", "100", ""),
        ("104", "104", "22.5", "NA"),
    }


def test_snapshot_estimates_handle_split_requests_and_corrupt_files(spark, tmp_path):
    events = (
        make_five_trips((1, 2), "10:12:30")
        + make_five_trips((2, 3), "10:04")
        + make_trip(None, route=(1, 2))
    )
    first = make_snapshot(events[::2])
    second = make_snapshot(events[1::2], inline=True)
    hierarchy_csv = (
        "LOC_DESCR,DEPT_DESCR\nROOM 1,Site Elm\nROOM 2,NO DEPARTMENT\nROOM 3,Fir\n"
    )
    input_dir = write_tables(
        tmp_path / "in",
        snapshot_workbooks=make_file_rows(
            a=first, b=second, again=second, cut=first[:200]
        ),
        hierarchy_files=[{"file_name": "rooms.csv", "file_text": hierarchy_csv}],
    )
    estimates_df = publishing.estimates_from_snapshots(
        spark, input_dir, output_dir=tmp_path, run_date=JUNE
    )
    assert [row for row in sorted(collect_rows(estimates_df)) if row[0] == "ELM"] == [
        ("ELM", "ELM", 8),
        ("ELM", "FIR", 16),
        ("ELM", "ROOM 2", 12),
    ]
    assert (
        len(
            list(
                read_csv_records(
                    tmp_path / f"predicted_transit_times_by_name {JUNE}.csv"
                )
            )
        )
        == 9
    )
    report = sinks.read_document(spark, tmp_path, f"run_report {JUNE}")
    assert (report["trips"], report["coverage"], report["mape"]) == (10, 1.0, None)


def test_last_valid_mapping_workbook_supplies_units_and_rules(spark, tmp_path):
    def make_mapping(code):
        depts = [
            ["dept", "dept_name", "unit"],
            [101, "Elm", "ward"],
            [102, "Scanner", "mri"],
        ]
        return make_workbook(
            {"Depts": depts, "Unit to Unit": [[], ["Origin", "mri"], ["ward", code]]}
        )

    workbooks = make_file_rows(
        a=make_mapping("A"),
        b=make_mapping("D"),
        c=make_workbook({"Depts": [["dept"], [101]]}),
    )
    events = make_five_trips((1, 2), "10:12") + make_five_trips((3, 4), "10:12")
    input_dir = write_tables(
        tmp_path, transport_events=events, mapping_workbooks=workbooks
    )
    actual = collect_rows(publishing.estimates_from_mapping_workbook(spark, input_dir))
    assert len(actual) == 4
    assert (
        101,
        102,
        12,
        "Elm",
        "ward",
        "Scanner",
        "mri",
        "fixed_dept",
        BY_ID.fixed_dept,
    ) in actual
    with pytest.raises(LookupError):
        publishing.estimates_from_mapping_workbook(spark, input_dir, file_name="c")


def test_invalid_workbooks_are_reported_skipped_and_rejected_when_requested(
    spark, tmp_path
):
    def make_mapping(header="unit", unit="ward", labels=("Origin", "ward"), code="A"):
        depts = [["dept", "dept_name", header], [101, "Elm", unit], [102, "Fir", unit]]
        return make_workbook(
            {"Depts": depts, "Unit to Unit": [[], labels, ["ward", code]]}
        )

    workbooks = make_file_rows(
        a=make_mapping(),
        b=make_mapping("units"),
        c=make_mapping(unit=None),
        d=make_mapping(labels=()),
        e=make_mapping(code=None),
    )
    events = make_five_trips((1, 2), "10:12")
    output_dir = tmp_path / "out"
    input_dir = write_tables(
        tmp_path / "in", transport_events=events, mapping_workbooks=workbooks
    )
    publish = partial(
        publishing.estimates_from_mapping_workbook,
        spark,
        input_dir,
        BY_ID,
        output_dir,
        JUNE,
    )
    assert publish().count() == 4
    assert dict(
        collect_rows(spark.read.parquet(f"{output_dir}/unusable_workbooks {JUNE}"))
    ) == {
        "b": "no column unit",
        "c": "no department has a unit",
        "d": "the matrix has no labelled rule",
        "e": "the matrix has no labelled rule",
    }
    original_files = part_names(output_dir)
    with pytest.raises(LookupError, match="b: no column unit"):
        publish(file_name="b")
    assert part_names(output_dir) == original_files


def test_by_id_and_by_name_exports_do_not_overwrite_each_other(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", transport_events=make_five_trips((1, 2), "10:12")
    )
    for job in (publishing.estimates_by_id, publishing.estimates_by_name):
        job(spark, input_dir, output_dir=tmp_path, run_date=JUNE)
    assert [
        len(next(read_csv_records(path))) for path in sorted(tmp_path.glob("*.csv"))
    ] == [9, 3]


def test_region_partition_is_cleared_when_no_pair_meets_min_trips(spark, tmp_path):
    north_events = [
        row | {"region_name": "North/East: 1"}
        for row in make_five_trips((3, 4), "10:12")
    ]
    input_dir = write_tables(
        tmp_path / "in",
        transport_events=make_five_trips((1, 2), "10:12") + north_events,
    )
    assert (
        publishing.estimates_all_regions(spark, input_dir, output_dir=tmp_path).count()
        == 8
    )
    strict_settings = replace(BY_ID, region="North/East: 1", min_trips=6)
    assert publishing.estimates_all_regions(
        spark, input_dir, strict_settings, tmp_path
    ).isEmpty()
    stored_df = spark.read.parquet(f"{tmp_path}/estimates_by_region")
    assert collect_rows(stored_df.groupBy("region_name").count()) == [
        ("Main Region", 4)
    ]


@pytest.mark.parametrize("name", ["estimates_monthly_backfill", "estimate_table_merge"])
def test_rejects_output_dir_written_with_different_settings(spark, tmp_path, name):
    job = getattr(publishing, name)
    input_dir = write_tables(tmp_path / "in", transport_events=[])
    job(spark, input_dir, BY_ID, tmp_path)
    job(spark, input_dir, replace(BY_ID, seed=1), tmp_path)
    for other_settings in (
        replace(BY_ID, region="North Region"),
        replace(BY_ID, min_trips=6),
    ):
        with pytest.raises(ValueError, match="other settings"):
            job(spark, input_dir, other_settings, tmp_path)


def test_legacy_units_understate_long_legs(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, transport_events=make_five_trips((1, 2), "11:33")
    )
    assert sorted(collect_rows(publishing.legacy_estimate_drift(spark, input_dir)))[
        :2
    ] == [
        ("WARD 1", "WARD 1", 8, 8),
        ("WARD 1", "WARD 2", 93, 4),
    ]


def test_regions_are_estimated_and_overwritten_independently(
    spark, rough, duck, tmp_path
):
    regions = duck.sql("SELECT DISTINCT region_name FROM transport_events").fetchall()
    expected = [
        (region, *row[:3], row.method, row.estimate)
        for (region,) in regions
        for row in sql_rows(duck, "pair_estimates", ("Main Region", str(region)))
    ]
    estimates_df = publishing.estimates_all_regions(spark, rough, output_dir=tmp_path)
    assert_same_rows(collect_rows(estimates_df), expected)

    table_path = tmp_path / "estimates_by_region"
    north_files = part_names(table_path / "region_name=North Region")
    publishing.estimates_all_regions(spark, rough, BY_ID, tmp_path)
    assert (
        north_files
        and part_names(table_path / "region_name=North Region") == north_files
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(str(table_path)).select(estimates_df.columns)),
        expected,
    )


def test_backfill_skips_completed_dates_and_recomputes_incomplete_dates(
    spark, rough, duck, tmp_path
):
    publishing.estimates_monthly_backfill(
        spark, rough, output_dir=tmp_path, run_dates=[JULY]
    )
    july_files = part_names(tmp_path / "estimate_runs" / str(JULY))
    incomplete_dir = tmp_path / "estimate_runs" / str(AUGUST)
    incomplete_dir.mkdir()
    (incomplete_dir / "part-half-written.parquet").write_text(
        "made-up debris of a stopped run"
    )

    estimates_df = publishing.estimates_monthly_backfill(
        spark, rough, output_dir=tmp_path
    )
    expected = [
        (day, *row)
        for day in (JUNE, JULY, AUGUST)
        for row in expected_estimates(duck, day)
    ]
    assert_same_rows(collect_rows(estimates_df), expected)
    assert part_names(tmp_path / "estimate_runs" / str(JULY)) == july_files


def test_request_spanning_periods_is_evaluated_separately_per_period(spark, tmp_path):
    correction = make_event(
        1, "Completed", "10:30", transport_date=at("2018-06-15 00:00")
    )
    handover = make_event(
        1, "Completed", "10:40", transport_date=at("2018-07-15"), transporter_id=8
    )
    input_dir = write_tables(
        tmp_path, transport_events=make_trip(1) + [correction, handover]
    )
    estimates_df = publishing.estimates_monthly_backfill(
        spark, input_dir, replace(BY_ID, min_trips=1)
    )
    history_df = estimates_df.filter("method = 'history'").select(
        "run_date", "trips", "estimate"
    )
    assert sorted(collect_rows(history_df)) == [(JUNE, 1, 10), (JULY, 1, 30)]


def test_merge_reports_changes_and_is_idempotent(spark, rough, duck, tmp_path):
    old, new = (
        {row[:2]: row[-1] for row in expected_estimates(duck, day)}
        for day in (JULY, AUGUST)
    )

    def get_merge_action(pair):
        if pair in old and pair in new:
            return "keep" if old[pair] == new[pair] else "update"
        return "delete" if pair in old else "insert"

    expected = [
        (*pair, get_merge_action(pair), old.get(pair), new.get(pair))
        for pair in old | new
    ]
    changes_df = publishing.estimate_table_merge(spark, rough, output_dir=tmp_path)
    assert_same_rows(collect_rows(changes_df), expected)
    original_files = part_names(tmp_path)
    changes_df = publishing.estimate_table_merge(spark, rough, output_dir=tmp_path)
    assert_same_rows(collect_rows(changes_df), expected)
    assert part_names(tmp_path) == original_files
