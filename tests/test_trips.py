"""Tests for building trips from events, using hand-calculated expected results."""

from dataclasses import replace

import pytest

from tests.builders import LOOKUPS, at, make_event, make_trip, write_tables
from tests.support import assert_same_rows, collect_rows, sql_rows
from wardway import BY_ID, BY_NAME
from wardway.plans import quality, trip_tables

HOLD_STATUSES = ("Delayed", "Postponed", "Future")

# order_id -> (events, minutes by ID, minutes by name, duration by name in legacy units).
CASES = {
    1: (make_trip(1, started="10:02:30", completed="10:12"), 12, 11, 11),
    2: (
        make_trip(2) + [make_event(2, "Acknowledged", "09:58", transporter_id=8)],
        10,
        10,
        10,
    ),
    3: (make_trip(3, started="10:00:45", completed="10:05:45"), 5.75, 5, 50),
    4: (make_trip(4, started="10:05", completed="11:35"), 95, 95, 6),
    5: (make_trip(5, started="09:58", completed="10:08"), 8, 8, 8),
    6: (make_trip(6, started="10:00", completed="10:00"), None, None, None),
    7: (make_trip(7, started=None), None, None, None),
    8: (make_trip(8)[1:], None, 10, 10),
    9: (make_trip(9) + [make_event(9, "Delayed", "10:01")], 10, 10, 10),
    10: (
        make_trip(10) + [make_event(10, hold, "09:00") for hold in HOLD_STATUSES],
        None,
        10,
        10,
    ),
    11: (
        make_trip(11)[:3] + [make_event(11, "Completed", "10:10", transporter_id=8)],
        None,
        None,
        None,
    ),
    12: (make_trip(12) * 3, 10, 10, 10),
    13: (
        make_trip(13) + [make_event(13, "Completed", "10:10", transporter_id=None)],
        10,
        10,
        10,
    ),
    14: (
        make_trip(14) + [make_event(14, "Completed", "10:10", transporter_id=6)],
        None,
        None,
        None,
    ),
    15: (
        make_trip(15) + [make_event(15, "Completed", None, transporter_id=6)],
        10,
        10,
        10,
    ),
    16: (
        make_trip(16) + [make_event(16, "Completed", "10:30", route=(1, 99))],
        10,
        None,
        None,
    ),
    17: (make_trip(17, round_trip_yn="N"), 10, None, None),
    18: (make_trip(18, transport_type="Specimen"), 10, None, None),
    19: (make_trip(19, current_status="Canceled"), None, None, None),
    20: (make_trip(20, transport_date=at("2018-03-01 00:00")), 10, None, None),
    21: (make_trip(21, region_name="MAIN REGION"), None, None, None),
    22: (
        make_trip(22)
        + [
            make_event(22, hold, "09:00", transporter_id=None) for hold in HOLD_STATUSES
        ],
        10,
        10,
        10,
    ),
    23: (make_trip(23, route=(99, 2)), None, None, None),
}


@pytest.fixture(scope="module")
def cases(tmp_path_factory):
    events = [row for rows, *_ in CASES.values() for row in rows]
    return write_tables(tmp_path_factory.mktemp("cases"), transport_events=events[::-1])


def durations(trips_df):
    return dict(collect_rows(trips_df.select("order_id", "duration")))


def expected_durations(index):
    return {order_id: case[index] for order_id, case in CASES.items() if case[index]}


def test_trips_by_id(spark, cases):
    assert durations(trip_tables.trips_by_id(spark, cases)) == expected_durations(1)


def test_trips_by_name(spark, cases):
    assert durations(trip_tables.trips_by_name(spark, cases)) == expected_durations(2)


def test_trips_by_name_in_legacy_units(spark, cases):
    settings = replace(BY_NAME, legacy_units=True)
    assert durations(
        trip_tables.trips_by_name(spark, cases, settings)
    ) == expected_durations(3)


@pytest.mark.parametrize(
    "option, affected",
    [
        ("drop_any_hold", {9}),
        ("one_way_only", {17}),
        ("patients_only", {18}),
        ("keep_handovers", {11, 14}),
    ],
)
def test_option_affects_only_matching_trips(spark, cases, option, affected):
    actual = durations(
        trip_tables.trips_by_id(spark, cases, replace(BY_ID, **{option: True}))
    )
    assert set(actual) ^ set(expected_durations(1)) == affected


def test_attrition_reports_first_failing_rule(spark, cases):
    assert dict(collect_rows(quality.trip_attrition(spark, cases).drop("share"))) == {
        "not_completed": 1,
        "unmapped": 1,
        "missing_status": 2,
        "split": 2,
        "held": 1,
        "not_positive": 1,
        "trip": len(expected_durations(1)),
    }


def test_location_maps_to_lowest_department_id_with_a_unit(spark, tmp_path):
    mappings = [(1, 105), (1, 103), (1, 103), (1, 50), (1, None), (None, 109)]
    locations = [
        {"location_id": location, "department_id": dept} for location, dept in mappings
    ]
    input_dir = write_tables(
        tmp_path,
        transport_events=make_trip(1, route=(1, None)),
        location_depts=locations,
    )
    trips_df = trip_tables.trips_by_id(spark, input_dir)
    columns = (
        "from_dept",
        "to_dept",
        "transport_mode",
        "hour_assigned",
        "day_assigned",
    )
    assert collect_rows(trips_df.select(*columns)) == [(103, 109, "Missing", 9, 3)]


def test_cleaning_lookup_names_resolves_unmatched_location(spark, tmp_path):
    hierarchy = LOOKUPS["location_hierarchy"][1:] + [
        {"loc_descr": "Site Room 1", "dept_descr": "NO DEPARTMENT"}
    ]
    input_dir = write_tables(
        tmp_path, transport_events=make_trip(1), location_hierarchy=hierarchy
    )
    matched_df = trip_tables.trips_by_name(
        spark, input_dir, replace(BY_NAME, clean_lookup_names=True)
    )
    assert trip_tables.trips_by_name(spark, input_dir).isEmpty()
    assert collect_rows(matched_df.select("from_dept", "to_dept")) == [
        ("ROOM 1", "WARD 2")
    ]
    assert collect_rows(quality.unmatched_location_names(spark, input_dir)) == [
        ("ROOM 1", 1, "ROOM 1")
    ]


def test_reconciliation_joins_by_id_and_by_name_trips_over_shared_period(
    spark, rough, duck
):
    end_date_override = ("< '2018-07-01'", "< '2018-03-01'")
    by_id = {
        row.order_id: row.duration
        for row in sql_rows(duck, "trips_by_id", end_date_override)
    }
    by_name = {row.order_id: row.duration for row in sql_rows(duck, "trips_by_name")}
    expected = [
        (order_id, "by_id", by_id[order_id], None, None)
        for order_id in by_id.keys() - by_name
    ]
    expected += [
        (order_id, "by_name", None, by_name[order_id], None)
        for order_id in by_name.keys() - by_id
    ]
    expected += [
        (
            order_id,
            "both",
            by_id[order_id],
            by_name[order_id],
            round((by_id[order_id] - by_name[order_id]) * 60),
        )
        for order_id in by_id.keys() & by_name
    ]
    assert_same_rows(
        collect_rows(quality.profile_reconciliation(spark, rough)), expected
    )
