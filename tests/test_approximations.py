"""Tests that approximate aggregates stay within their documented error bounds."""

from collections import defaultdict

import numpy as np

from tests.support import collect_rows, sql_rows
from wardway.plans import routes, staffing


def test_route_quantile_rank_error_is_within_one_percent(spark, rough, duck):
    durations = defaultdict(list)
    for row in sql_rows(duck, "trips_by_id"):
        durations[row.from_dept, row.to_dept].append(row.duration)
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(routes.route_quantiles_approx(spark, rough))
    }
    assert actual.keys() == {
        route for route, minutes in durations.items() if len(minutes) >= 5
    }
    for route, (trip_count, *quantiles) in actual.items():
        minutes = np.array(durations[route])
        assert trip_count == len(minutes)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                (minutes < value).mean() - 0.01
                <= probability
                <= (minutes <= value).mean() + 0.01
            )


def test_distinct_counts_are_within_five_percent(spark, rough, duck):
    exact_rows = duck.sql("""
        SELECT region_name, period, count(*), count(DISTINCT pat_id),
          count(DISTINCT transport_request_id)
        FROM transport_events, unnest([strftime(transport_date, '%Y-%m'), 'all']) periods(period)
        WHERE region_name IS NOT NULL AND transport_date IS NOT NULL
        GROUP BY ALL
        """).fetchall()
    approx_rows = collect_rows(staffing.distinct_patients_approx(spark, rough))
    for actual, expected in zip(sorted(approx_rows), sorted(exact_rows), strict=True):
        assert actual[:3] == expected[:3]
        assert all(
            abs(a - b) <= max(2, 0.05 * b) for a, b in zip(actual[3:], expected[3:])
        )
