"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import make_arrow_table, at, make_event, make_trip, write_tables
from tests.support import assert_matches_sql, collect_rows, fail_after_batch
from wardway import statements
from wardway.cli import JOBS
from wardway.schemas import SchemaError
from wardway.streaming import activity, archive, live_trips, requests
from wardway.streaming.feed import MicroBatchConfig

STREAMS = [name for name in JOBS if name.startswith("stream_")]


@pytest.fixture(scope="module")
def scattered(rough, tmp_path_factory):
    """Split the event log into three files by load time, assigning about 10% of rows at random."""
    input_dir = tmp_path_factory.mktemp("scattered")
    for name in ("location_depts", "dept_units"):
        shutil.copy(f"{rough}/{name}.parquet", input_dir)
    events = pq.read_table(f"{rough}/transport_events.parquet").sort_by("loaded_at")
    rng = np.random.default_rng(2)
    num_rows = events.num_rows
    ordered_file_ids = np.arange(num_rows) * 3 // num_rows
    file_ids = np.where(
        rng.random(num_rows) < 0.1, rng.integers(3, size=num_rows), ordered_file_ids
    )
    (input_dir / "transport_events.parquet").mkdir()
    for file_id in range(3):
        path = input_dir / "transport_events.parquet" / f"{file_id}.parquet"
        pq.write_table(events.filter(file_ids == file_id), path)
    return str(input_dir)


class EventFeeder:
    """Feeds synthetic events to a streaming job, one input file per run."""

    def __init__(self, spark, folder, job):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.log = folder / "in" / "transport_events.parquet"
        self.log.mkdir(parents=True)
        self.inputs = write_tables(folder / "in")

    def deliver(self, *events):
        return sorted(collect_rows(self.run(*events)))

    def run(self, *events):
        path = self.log / f"{len(list(self.log.iterdir()))}.parquet"
        pq.write_table(make_arrow_table("transport_events", events), path)
        return self.job(self.spark, self.inputs, output_dir=self.folder)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_failure_and_restart(
    spark, scattered, duck, tmp_path, name
):
    def run_stream():
        return JOBS[name](
            spark,
            scattered,
            output_dir=tmp_path,
            pace=MicroBatchConfig(files_per_batch=1),
        )

    with fail_after_batch(batch=1), pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        run_stream()
    assert_matches_sql(run_stream(), duck, statements.load(name))


def test_stream_reads_single_file_source(spark, rough, duck):
    stored_df = archive.stream_event_ingest(spark, rough)
    assert_matches_sql(stored_df, duck, statements.load("stream_event_ingest"))


def test_stream_raises_schema_error_on_missing_column(spark, tmp_path):
    events = make_arrow_table("transport_events", make_trip(1)).drop_columns(
        "transporter_id"
    )
    pq.write_table(events, tmp_path / "transport_events.parquet")
    with pytest.raises(SchemaError):
        archive.stream_event_ingest(spark, tmp_path)


def test_alert_fires_as_event_time_advances_and_is_retracted_by_late_completion(
    spark, tmp_path
):
    feeder = EventFeeder(spark, tmp_path, requests.stream_overdue_requests)
    assert (
        feeder.deliver(
            make_event(1, "Acknowledged", "10:00"), make_event(2, "Pending", "11:00")
        )
        == []
    )
    assert feeder.deliver(make_event(3, "Pending", "11:00:00.5")) == [
        (1, at("10:00"), None)
    ]
    assert feeder.deliver(make_event(1, "Completed", "10:00")) == []


def test_late_event_merges_two_shifts(spark, tmp_path):
    feeder = EventFeeder(spark, tmp_path, activity.stream_transporter_shifts)
    early_events = [
        make_event(1, "Completed", time) for time in ("01:00", "06:00", "07:00")
    ]
    assert len(feeder.deliver(*early_events, make_event(2, "Completed", "11:00"))) == 3
    assert feeder.deliver(make_event(2, "Acknowledged", "09:00")) == [
        (7, at("01:00"), at("01:00"), 1),
        (7, at("06:00"), at("11:00"), 2),
    ]


@pytest.mark.parametrize(
    "job, tables",
    [
        (archive.stream_event_ingest, "events"),
        (activity.stream_hourly_demand, "seen hours/changes"),
        (activity.stream_transporter_shifts, "marks shifts/changes"),
    ],
)
def test_restart_prunes_batches_between_late_duplicate_and_new_event(
    spark, tmp_path, job, tables
):
    old, middle, new = (
        make_event(n, "Completed", f"2017-0{n}-05 10:00") for n in (3, 5, 7)
    )
    feeder = EventFeeder(spark, tmp_path, job)
    feeder.deliver(old)
    feeder.deliver(middle)
    patterns = [f"*/{table}/batch-00000001/part-*" for table in tables.split()]
    backups = {
        path: path.read_bytes()
        for pattern in patterns
        for path in tmp_path.glob(pattern)
    }
    for path in backups:
        path.write_text("made-up damage that would fail any read")
    feeder.run(old, new)
    for path, content in backups.items():
        path.write_bytes(content)
    assert backups and len(feeder.deliver()) == 3


def test_stream_rejects_output_dir_written_with_different_settings(spark, tmp_path):
    feeder = EventFeeder(spark, tmp_path, activity.stream_transporter_shifts)
    feeder.deliver()
    with pytest.raises(ValueError, match="other settings"):
        activity.stream_transporter_shifts(
            spark, feeder.inputs, tmp_path, gap_minutes=30
        )


def test_request_status_breaks_ties_by_stage_then_transporter(spark, tmp_path):
    tied_events = [
        make_event(1, "Acknowledged", "10:00", transporter_id=transporter)
        for transporter in (None, 9, 8)
    ]
    other_events = [
        make_event(1, "Assigned", "10:00"),
        make_event(1, "completed", "11:00"),
    ]
    other_events += [make_event(2, "Pending", None)]
    feeder = EventFeeder(spark, tmp_path, requests.stream_request_status)
    assert feeder.deliver(
        make_event(1, "Pending", "09:00"), *tied_events, *other_events
    ) == [(1, "Acknowledged", at("10:00"), 8, at("09:00"))]


def test_hourly_demand_counts_distinct_requests_and_transporters(spark, tmp_path):
    assert EventFeeder(spark, tmp_path, activity.stream_hourly_demand).deliver(
        make_event(1, "Pending", "10:00", transporter_id=None),
        make_event(1, "Pending", "10:30"),
        make_event(2, "Completed", "10:59:59.9"),
        make_event(3, "Assigned", "11:00", transporter_id=None),
        make_event(4, "Pending", "12:00", region_name=None),
    ) == [("Main Region", at("10:00"), 1, 1, 1), ("Main Region", at("11:00"), 0, 0, 0)]


def test_forecast_adds_estimate_to_acknowledgement_time(spark, tmp_path):
    history = [
        row
        for order_id in range(5)
        for row in make_trip(order_id, completed="10:12:30")
    ]
    overrides = {"transport_date": at("2019-01-01"), "current_status": "Acknowledged"}
    new_events = [make_event(7, "Acknowledged", "11:00", (2, 1), **overrides)]
    new_events += [make_event(8, "Acknowledged", "11:00", (1, 0))]
    feeder = EventFeeder(spark, tmp_path, requests.stream_completion_forecast)
    assert feeder.deliver(*history, *new_events)[5:] == [
        (7, at("11:00"), 102, 101, 12.5, at("11:12:30")),
        (8, at("11:00"), 101, None, None, None),
    ]


def test_pair_row_is_deleted_when_its_last_trip_is_retracted(spark, tmp_path):
    feeder = EventFeeder(spark, tmp_path, live_trips.stream_pair_stats)
    assert len(feeder.deliver(*make_trip(1), *make_trip(2, route=(3, 4)))) == 2
    correction = make_event(1, "Completed", "10:20")
    handover = make_event(2, "Completed", "10:20", route=(3, 4), transporter_id=8)
    assert feeder.deliver(correction, handover) == [(101, 102, 1, 20, False)]
