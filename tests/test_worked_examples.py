"""Job tests using small synthetic event logs and hand-calculated expected results."""

import math
from dataclasses import replace
from datetime import date

import pytest

from tests.builders import LOOKUPS, at, make_event, make_trip, write_tables
from tests.support import assert_same_rows, collect_rows
from wardway import BY_ID
from wardway.cli import JOBS

SINGLE_TRIP_SETTINGS = replace(BY_ID, min_trips=1)
# Order IDs that the default seed assigns to the training and test sets, respectively.
TRAINING, TESTED = [1, 2, 5], [3, 4, 7]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, events, columns="*", tables=None, **options):
        input_dir = write_tables(
            tmp_path / "in", transport_events=events, **(tables or {})
        )
        return collect_rows(
            JOBS[name](spark, input_dir, **options).selectExpr(*columns.split())
        )

    return run_job


def make_route_trips(*routes):
    """Build events for one trip starting at 10:00 per (origin, destination, minutes) tuple."""
    return [
        row
        for order_id, (*route, minutes) in enumerate(routes)
        for row in make_trip(
            order_id, started="10:00", completed=f"10:{minutes:02d}", route=route
        )
    ]


def make_busy_trip(order_id, start, end, **overrides):
    return make_trip(order_id, start, start, end, **overrides)


def test_histogram_filters_by_origin_and_destination(run):
    events = make_route_trips(
        (1, 2, 5), (1, 2, 5), (1, 2, 7), (2, 1, 5), (1, 3, 5), (3, 2, 9)
    )
    assert_same_rows(
        run("named_route_histograms", events, origin="WARD 1", destination="WARD 2"),
        [
            ("WARD 1", "WARD 2", 5, 2, "Ward 1 to Ward 2"),
            ("WARD 1", "WARD 2", 7, 1, "Ward 1 to Ward 2"),
        ],
    )
    inbound_rows = run(
        "named_route_histograms", events, "from_dept duration", destination="WARD 2"
    )
    assert sorted(inbound_rows) == [("WARD 1", 5), ("WARD 1", 7), ("WARD 3", 9)]


def test_histogram_bin_boundary_falls_between_90_and_91_seconds(run):
    events = make_trip(1, started="10:00:10", completed="10:01:30") + make_busy_trip(
        2, "10:00", "10:01:31"
    )
    events += make_busy_trip(3, "10:00", "10:00:29")
    mean = (90 + 91 + 29) / 3 / 60
    assert_same_rows(
        run("duration_histogram", events), [(101, 102, n, 1, mean) for n in range(3)]
    )


def test_overlap_audit_includes_one_preceding_and_two_following_trips(run):
    end_times = ["01:10", "03:00", "04:00:01", "04:10", "05:10", "06:10"]
    events = [
        row
        for n, end in enumerate(end_times, 1)
        for row in make_busy_trip(n, f"0{n}:00", end)
    ]
    events += make_busy_trip(8, "02:00", "03:00", transporter_id=None)
    events += make_busy_trip(9, "02:30", "03:00", transporter_id=None)
    assert sorted(
        run("overlap_audit", events, "order_id next_acknowledged_at preassign_flag")
    ) == [
        (2, at("03:00"), 0),
        (3, at("04:00"), 1),
        (4, at("05:00"), 0),
        (5, at("06:00"), 0),
        (8, at("02:30"), 1),
        (9, None, None),
    ]


def test_back_to_back_trips_are_not_concurrent(run):
    intervals = [
        ("10:00", "10:20"),
        ("10:20", "11:30"),
        ("11:30", "12:20"),
        ("12:19", "12:40"),
    ]
    events = [
        row
        for order_id, interval in enumerate(intervals)
        for row in make_busy_trip(order_id, *interval)
    ]
    assert sorted(run("peak_concurrent_trips", events)) == [
        (at("10:00"), 2, 1, at("10:00")),
        (at("11:00"), 1, 1, at("11:00")),
        (at("12:00"), 1, 2, at("12:19")),
    ]


def test_wait_time_ignores_acknowledgements_before_request_opens(run):
    ack_times = {
        1: ["09:50"],
        2: ["09:50", "10:10", "10:30"],
        3: ["10:00"],
        4: ["10:02:00.9"],
    }
    events = [make_event(order_id, "Pending", "10:00") for order_id in ack_times]
    events += [
        make_event(order_id, "Acknowledged", time)
        for order_id in ack_times
        for time in ack_times[order_id]
    ]
    events += [
        make_event(5, "Acknowledged", "10:00"),
        make_event(6, "Pending", "11:59"),
    ]
    assert_same_rows(
        run("request_wait_times", events),
        [(None, 10, 4, 3, 4.0, 2.0, 8.4), (None, 11, 1, 0, None, None, None)],
    )


def test_nodes_are_numbered_in_department_order(spark, run, tmp_path):
    events = make_route_trips(*[(7, 2, 6)] * 5, *[(4, 4, 3)] * 5, *[(1, 2, 9)] * 4)
    edges = run("graph_edges", events, output_dir=tmp_path)
    assert sorted(edges) == [(104, 104, 2, 2, 3), (107, 102, 3, 1, 6)]
    nodes_df = spark.read.parquet(f"{tmp_path}/graph_nodes").select("dept", "node")
    assert sorted(collect_rows(nodes_df)) == [(102, 1), (104, 2), (107, 3)]


def test_finds_nearest_department_per_unit(run):
    units = [
        {"dept": 100 + n, "unit": "ward" if n == 1 else "lobby"} for n in range(1, 5)
    ]
    events = make_route_trips((3, 1, 4), (1, 2, 4), (4, 4, 9))
    tables = {"dept_units": units}
    assert sorted(
        run(
            "nearest_unit_department",
            events,
            "*",
            tables,
            settings=SINGLE_TRIP_SETTINGS,
        )
    ) == [
        (101, "lobby", 102, 4),
        (101, "ward", 101, 0),
        (102, "lobby", 102, 0),
        (102, "ward", 101, 4),
        (103, "lobby", 103, 0),
        (103, "ward", 101, 4),
        (104, "lobby", 104, 0),
    ]


ROUTES = [
    *[(1, 2, 6)] * 5,
    *[(2, 1, 9)] * 5,
    (3, 3, 2),
    (3, 3, 4),
    (4, 4, 9),
    (3, 1, 1),
]


@pytest.mark.parametrize(
    "name, rows",
    {
        "pair_stats": [
            (101, 102, 5, 6.0, True, 1),
            (102, 101, 5, 9.0, True, 2),
            (103, 103, 2, 3.0, False, 3),
            (103, 101, 1, 1.0, False, 4),
            (104, 104, 1, 9.0, False, 5),
        ],
        "route_asymmetry": [(101, 102, 5, 6.0, 5, 9.0, 1.5)],
        "same_dept_calibration": [(103, 2, 3.0, 5.0), (104, 1, 9.0, 5.0)],
        "departments_without_estimates": [(103, 3, 2, 2), (104, 1, 1, 1)],
    }.items(),
)
def test_route_statistics(run, name, rows):
    assert_same_rows(run(name, make_route_trips(*ROUTES)), rows)


def test_undisturbed_stats_exclude_trips_with_hold_or_round_trip_flag(run):
    events = (
        make_trip(1)
        + make_trip(2, completed="10:20")
        + [make_event(2, "Delayed", "10:01")]
    )
    events += make_trip(3, completed="10:30", round_trip_yn="N")
    events += make_trip(4, route=(3, 4), transport_type="Specimen")
    events += [make_event(1, "Delayed", "10:01", transporter_id=8)]
    assert sorted(run("pair_stats_undisturbed", events)) == [
        (101, 102, 3, 20, 1, 10),
        (103, 104, 1, 10, 0, None),
    ]


REASSIGNED_EVENTS = [
    make_event(1, "Pending", "09:00", transporter_id=None),
    make_event(1, "Acknowledged", "09:30", transporter_id=5),
    make_event(1, "Acknowledged", "10:00", transporter_id=8),
    make_event(1, "Acknowledged", "10:00"),
    make_event(1, "Acknowledged", None, transporter_id=1),
    make_event(1, "In Progress", "10:03"),
    make_event(1, "Completed", "10:10:30.9", transporter_id=None),
]


def test_keeps_latest_event_per_status_and_breaks_ties_by_lowest_transporter_id(run):
    actual = run(
        "latest_status_events",
        REASSIGNED_EVENTS * 2,
        "assignment_status transporter_id",
    )
    assert sorted(actual) == [
        ("Acknowledged", 7),
        ("Completed", None),
        ("In Progress", 7),
        ("Pending", None),
    ]


def test_status_pivot_has_one_row_per_request_and_transporter(run):
    columns = "transporter_id pending_at acknowledged_at completed_at"
    assert_same_rows(
        run("status_pivot", REASSIGNED_EVENTS, columns),
        [(None, at("09:00"), None, at("10:10:30.9")), (7, None, at("10:00"), None)],
    )


def test_change_to_null_transporter_counts_as_handover(run):
    events = REASSIGNED_EVENTS + make_trip(2) + make_trip(3, transporter_id=None)
    assert run("handover_audit", events) == [(1, 7, 7, None, 10.5)]


def test_enrichment_by_id_fans_out_on_duplicate_lookup_keys_and_flags_eligible_rows(
    run,
):
    events = [
        *[make_event(1, "Completed", "10:00")] * 2,
        make_event(2, "Pending", "10:00", (3, 4)),
    ]
    events += [make_event(3, "Completed", "10:00", (3, 99))]
    tables = {
        "location_depts": [
            *LOOKUPS["location_depts"],
            {"location_id": 1, "department_id": 9},
        ]
    }
    columns = "order_id from_dept from_unit to_dept final_dest eligible"
    assert sorted(run("enriched_events_by_id", events, columns, tables)) == [
        (1, 9, None, 102, None, False),
        (1, 101, "medical", 102, "to_dept", True),
        (2, 103, "medical", 104, "to_dept", False),
        (3, 103, "medical", None, None, False),
    ]


def test_names_are_normalized_before_deduplication_and_department_lookup(run):
    names = ("room 1", "Site ROOM 1")
    overrides = {"round_trip_yn": "N", "additional_requirements": ""}
    events = [
        make_event(1, "Completed", "10:00", transport_from_location=name)
        for name in names
    ]
    events += [make_event(2, "Completed", "10:00", (1, 99), **overrides)]
    columns = "order_id transport_from_location from_dept to_dept addl_requirements_flag eligible"
    assert sorted(run("enriched_events_by_name", events, columns)) == [
        (1, "ROOM 1", "WARD 1", "WARD 2", 0, True),
        (2, "ROOM 1", "WARD 1", None, 1, False),
    ]


def test_reports_reason_for_each_unmatched_location(run):
    locations = [
        {"location_id": n, "department_id": d} for n, d in [(1, 101), (2, None), (3, 9)]
    ]
    events = (
        make_trip(1, route=(1, 2))
        + make_trip(2, route=(3, 2))
        + make_trip(3, route=(4, None))
    )
    assert sorted(
        run("unmatched_location_ids", events, "*", {"location_depts": locations})
    ) == [
        (2, "no_department", 0, 2),
        (3, "no_unit", 1, 0),
        (4, "unknown_location", 1, 0),
    ]


def test_distinguishes_duplicate_lookup_rows_from_conflicts(run):
    units = [{"dept": 10**12, "unit": unit} for unit in "aab"]
    units += [{"dept": None}, {"dept": None}, {"dept": 5}]
    assert_same_rows(
        run("lookup_key_conflicts", [], "*", {"dept_units": units}),
        [("dept_units", "1000000000000", 3, 2), ("dept_units", None, 2, 1)],
    )


def test_completeness_counts_empty_strings_as_non_null(run):
    events = [
        make_event(1, "Pending", "10:00", transport_mode=mode)
        for mode in ("", "NA", "NA", None)
    ]
    profile = run("column_completeness", events)
    assert len(profile) == 28
    assert {("transport_mode", 4, 3, 0.75), ("pat_id", 4, 0, 0)} < set(profile)


def test_busiest_location_pairs_exclude_routes_below_minimum_support(run):
    routes = [(1, 2)] * 2996 + [(2, 1)] * 3 + [(3, 4), (1, None)]
    events = [make_event(1, "Pending", "10:00", route) for route in routes]
    actual = run("busiest_location_pairs_approx", events)
    assert sorted(actual) == [(1, 2, 2996, 3000), (2, 1, 3, 3000)]


def test_demand_groups_by_assignment_hour_and_keeps_negative_legs(run):
    events = make_trip(1) + make_trip(2, started="09:59", completed="10:20")
    assert run("weekly_demand_profile", events) == [(101, 3, 9, 2, 30, 1, 14)]


def test_unit_rule_determines_transporter_final_destination(run):
    tables = {
        "dept_units": [{"dept": 101, "unit": "medical"}, {"dept": 102, "unit": "mri"}],
        "unit_rules": [{"origin": "medical", "mri": "D"}] * 2,
    }
    assert sorted(
        run(
            "department_flow_balance",
            make_route_trips((1, 2, 5), (2, 1, 5)),
            "*",
            tables,
        )
    ) == [
        (101, 9, 1, 1, 0),
        (102, 9, 1, 0, -1),
        (BY_ID.fixed_dept, 9, 0, 1, 1),
    ]


WORKDAY = [
    *make_busy_trip(1, "10:00", "10:20"),
    *make_busy_trip(2, "10:15", "10:25"),
    *make_busy_trip(3, "23:50", "2017-09-06 00:10", route=(3, 4)),
    *make_busy_trip(4, "2017-09-06 08:00", "2017-09-06 08:15"),
    *make_busy_trip(5, "11:00", "11:15", transporter_id=None),
]


def test_repositioning_reports_gap_and_transit_time_to_next_same_day_trip(run):
    assert sorted(
        run("transporter_repositioning", WORKDAY, settings=SINGLE_TRIP_SETTINGS)
    ) == [
        (1, 7, 102, 2, 101, -300, 15),
        (2, 7, 102, 3, 103, 48_300, math.inf),
    ]


def test_daily_workload_merges_overlapping_intervals_and_groups_by_start_date(run):
    assert_same_rows(
        run("transporter_daily_workload", WORKDAY),
        [
            (7, date(2017, 9, 5), 3, 45, 850, 45 / 850),
            (7, date(2017, 9, 6), 1, 15, 15, 1),
        ],
    )


def test_higher_min_trips_covers_fewer_test_trips(run):
    trip_specs = [((1, 2), "10:10"), ((1, 2), "10:20"), ((3, 3), "10:05")]
    trip_specs += [((1, 2), "10:12"), ((3, 3), "10:06"), ((4, 5), "10:09")]
    orders = zip(TRAINING[:3] + TESTED, trip_specs)
    events = [
        row
        for n, (route, end) in orders
        for row in make_trip(n, completed=end, route=route)
    ]
    assert_same_rows(
        run("min_trips_sweep", events, highest=3),
        [(1, 2, 3, 2, 2 / 3, 2.0), (2, 1, 2, 1, 1 / 3, 3.0), (3, 0, 0, 0, 0.0, None)],
    )


def test_dummy_encoding_drops_reference_level(run):
    modes = {
        TRAINING[0]: None,
        TRAINING[1]: "Bed",
        TESTED[0]: "Bed",
        TESTED[1]: "Unseen",
    }
    events = [
        row
        for order_id, mode in modes.items()
        for row in make_trip(order_id, transport_mode=mode)
    ]
    assert_same_rows(
        run("dummy_encoded_trips", events, "order_id dummy_column value"),
        [
            (order_id, "transport_mode_Bed", value)
            for order_id, value in zip(modes, (0.0, 1.0, 1.0, 0.0))
        ],
    )


def make_delay_event(order_id, time, reason, **overrides):
    return make_event(
        order_id, "Delayed", time, transport_delay_reason=reason, **overrides
    )


def test_delay_spans_first_delay_event_to_next_progress_event(run):
    events = [
        # In progress before the delay, so the delay ends at completion: truncated to 90 seconds.
        make_event(1, "In Progress", "09:59"),
        *[make_delay_event(1, "10:00:00.5", "Lift")] * 2,
        make_delay_event(1, "10:01", "Nurse"),
        make_event(1, "Completed", "10:01:31"),
        # Resumes at the same timestamp, and is counted even though it was canceled.
        make_delay_event(2, "10:00", "Lift", current_status="Canceled"),
        make_event(2, "In Progress", "10:00", current_status="Canceled"),
        # Never resumes.
        make_event(3, "Completed", "09:00"),
        make_delay_event(3, "10:00", "Lift"),
        make_event(3, "In Progress ", "10:05"),
        # Both are excluded: one has a null timestamp and the other is in another region.
        make_delay_event(4, None, "Lift"),
        make_delay_event(5, "10:00", "Lift", region_name="North Region"),
    ]
    assert_same_rows(
        run("delay_reason_impact", events), [(101, "Lift", 3, 2, 1.5, 0.75)]
    )


def test_delay_ties_are_broken_by_lowest_reason_then_origin(run):
    events = [
        make_delay_event(1, "10:00", None, route=(1, 2)),
        make_delay_event(1, "10:00", "bed", route=(2, 1)),
        make_delay_event(1, "10:00", "Lift", route=(4, 1)),
        make_delay_event(1, "10:00", "Lift", route=(3, 1)),
        make_delay_event(1, "10:00", "Lift", route=(None, 1)),
        make_delay_event(2, "10:00", None, route=(77, 1)),
        make_delay_event(3, "10:00", "", route=(78, 1)),
        make_delay_event(4, "10:00", "", route=(79, 1)),
    ]
    groups = [(103, "Lift", 1), (None, None, 1), (None, "", 2)]
    assert_same_rows(
        run("delay_reason_impact", events), [(*g, 0, None, None) for g in groups]
    )


def test_all_mean_variants_match_when_every_trip_is_scored(run):
    events = [row for order_id in TRAINING for row in make_trip(order_id)]
    events += make_trip(TESTED[0], completed="10:05") + make_trip(
        TESTED[1], completed="10:20"
    )
    means = {"duration": 12.5, "prediction": 10.0, "error": 7.5, "pct_error": 0.75}
    expected = [(measure, 2, 0, *[mean] * 4) for measure, mean in means.items()]
    assert_same_rows(run("scored_column_means", events), expected)


def test_returns_one_row_per_measure_when_test_set_is_empty(run):
    events = [row for order_id in TRAINING for row in make_trip(order_id)]
    measures = ("duration", "prediction", "error", "pct_error")
    assert_same_rows(
        run("scored_column_means", events), [(m, 0, 0, *[None] * 4) for m in measures]
    )
