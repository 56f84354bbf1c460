"""A log that is too large for one task is dealt out by request, and gives the same results."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import (
    collect_set,
    count,
    input_file_name,
    spark_partition_id,
)

from tests.builders import at, make_event, make_trip, write_tables
from tests.support import assert_matches_sql, assert_same_rows, connect, collect_rows
from wardway import statements
from wardway.cli import JOBS
from wardway.operators import audits, grouping
from wardway.operators.events import REQUEST
from wardway.sources.tables import read_table

ROWS_PER_TASK, CROWD_ROWS, CROWDED = 200, 100, 1


@pytest.fixture(autouse=True)
def small_tasks():
    with mock.patch.multiple(
        grouping, ROWS_PER_TASK=ROWS_PER_TASK, CROWD_ROWS=CROWD_ROWS
    ):
        yield


def make_events() -> list[dict]:
    """Made-up trips with later copies, tied completions and events without a time or status."""
    rows = [
        row
        for order in range(400)
        for row in make_trip(order, route=(1 + order % 10, 2))
    ]
    rows += [row | {"loaded_at": at("23:30")} for row in rows[::7]]
    rows += [
        make_event(order, "Completed", "10:10", transporter_id=3)
        for order in range(0, 400, 9)
    ]
    return rows + [
        make_event(2, "Completed", None),
        make_event(3, None, "10:00"),
        *make_trip(None) * 2,
    ]


@pytest.fixture(scope="module")
def ordinary(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("ordinary"), transport_events=make_events()
    )


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> str:
    """The same log in three files, each with many copies of one event from several loads."""
    loads = [at("22:00"), None, at("21:00")] * 300
    copies = [make_event(CROWDED, "Pending", "09:00", loaded_at=load) for load in loads]
    whole = tmp_path_factory.mktemp("whole")
    write_tables(whole, transport_events=make_events() + copies)
    folder = write_tables(tmp_path_factory.mktemp("crowded"))
    log = read_table(spark, whole, "transport_events")
    log.repartition(3).write.parquet(f"{folder}/transport_events.parquet")
    return folder


def assert_partitioned_by_request(rows, request, capsys):
    """Tasks are small, each request lies in one, and the scan's tasks hold no rows."""
    rows.explain()
    below_shuffle = capsys.readouterr().out.split("REPARTITION_BY_NUM")[1]
    assert not re.search("Sort|Aggregate|Exchange", below_shuffle.split("FileScan")[0])
    tasks = rows.groupBy(spark_partition_id()).agg(count("*"), collect_set(request))
    _, sizes, requests = zip(*tasks.collect())
    assert len(sizes) >= 8 and max(sizes) <= 2 * ROWS_PER_TASK
    assert sum(map(len, requests)) == len(set().union(*requests))


def test_validation_deals_whole_requests_to_small_tasks(spark, ordinary, capsys):
    tables = (
        read_table(spark, ordinary, name)
        for name in ("transport_events", "location_depts")
    )
    assert_partitioned_by_request(audits.classify_rows(*tables), REQUEST, capsys)


def test_trips_are_assembled_in_small_tasks(spark, ordinary, capsys):
    assert_partitioned_by_request(
        JOBS["trips_by_id"](spark, ordinary), "order_id", capsys
    )


@pytest.mark.parametrize(
    "name", ["trips_by_id", "trips_by_name", "trip_attrition", "status_pivot"]
)
def test_trips_do_not_depend_on_the_size_of_a_task(spark, crowded, name):
    with mock.patch.object(grouping, "ROWS_PER_TASK", 10**6):
        expected = collect_rows(JOBS[name](spark, crowded))
    assert expected
    assert_same_rows(collect_rows(JOBS[name](spark, crowded)), expected)


def test_the_log_is_compacted_in_small_tasks(spark, ordinary, crowded, capsys):
    name = "latest_status_events"
    assert_partitioned_by_request(JOBS[name](spark, ordinary), REQUEST, capsys)
    assert_matches_sql(
        JOBS[name](spark, crowded), connect(crowded), statements.load(name)
    )


def test_a_large_batch_of_the_feed_is_stored_by_request(spark, ordinary, tmp_path):
    stored = JOBS["stream_event_ingest"](spark, ordinary, tmp_path)
    files = stored.select(REQUEST, input_file_name()).distinct()
    assert len(stored.inputFiles()) >= 8
    assert files.count() == stored.select(REQUEST).distinct().count()


def test_the_feed_stores_a_much_copied_event_once(spark, crowded, tmp_path):
    stored = JOBS["stream_event_ingest"](spark, crowded, tmp_path)
    log = read_table(spark, crowded, "transport_events")
    assert_same_rows(collect_rows(stored), set(collect_rows(log.drop("loaded_at"))))
