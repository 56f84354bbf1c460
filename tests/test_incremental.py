"""Tests for incremental tables and the trip table upsert job."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.builders import at, make_event, make_trip, write_tables
from tests.support import (
    assert_same_rows,
    connect,
    collect_rows,
    sql_rows,
    fail_after_batch,
)
from wardway.operators.relational import create_local_df
from wardway.plans.trip_tables import (
    LOAD_CUTOFFS,
    read_trip_table,
    trip_table_upsert,
    trips_by_id,
)
from wardway.session import materialize, scratch_scope, run_concurrently, tidy
from wardway.sources.incremental import DistinctTable, KeyedTable

COLUMNS = "key int, value string"


def test_keyed_table_replays_changes_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, COLUMNS, ["key"], snapshot_every=2)
    states = [{1: "a", 2: None}, {1: "b", 2: None, 3: "c"}, {2: "d"}, {}, {1: "a"}]
    for batch, state in enumerate(states):
        table.replace(
            batch, table.read(), create_local_df(spark, state.items(), COLUMNS)
        )
    assert list((tmp_path / "snapshots").iterdir())
    assert [
        dict(collect_rows(table.read(before=batch + 1))) for batch in range(5)
    ] == states
    changes_df = table.changes().filter("batch_no = 1").select("key", "action")
    assert sorted(collect_rows(changes_df)) == [(1, "update"), (3, "insert")]


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, COLUMNS, ["key"])
    table.upsert(1, create_local_df(spark, [(1, "first")], COLUMNS))
    uncommitted_dir = tmp_path / "changes" / "batch-00000002"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("made-up debris of a stopped run")
    assert collect_rows(table.read()) == [(1, "first")]

    table.upsert(2, create_local_df(spark, [(1, "second")], COLUMNS))
    table.upsert(2, create_local_df(spark, [(1, "repeated")], COLUMNS))
    assert collect_rows(table.read()) == [(1, "second")]
    with pytest.raises(ValueError, match="too late"):
        table.upsert(0, create_local_df(spark, [], COLUMNS))


def test_distinct_table_deduplicates_rows_with_nulls(spark, tmp_path):
    table = DistinctTable(spark, tmp_path, COLUMNS, ["key"])
    initial_rows = [(1, None), (1, None), (None, "a")]
    incoming_df = create_local_df(
        spark, [*initial_rows, (1, "b"), (None, None)], COLUMNS
    )
    table.add(0, create_local_df(spark, initial_rows, COLUMNS))
    for _ in range(2):
        assert_same_rows(
            collect_rows(table.add(1, incoming_df)), [(1, "b"), (None, None)]
        )
    assert table.read().count() == 4


def input_partitions(df):
    return {int(Path(file).parent.name[-2:]) for file in df.inputFiles()}


def location(table):
    return Path(urlparse(table.inputFiles()[0]).path)


def test_reopened_table_prunes_batches_by_key(spark, tmp_path):
    def make_df(*keys):
        return create_local_df(spark, [(key, "a") for key in keys], COLUMNS)

    table = DistinctTable(spark, tmp_path, COLUMNS, ["key"])
    for batch, keys in enumerate([[-1, 2], [], [3, 9], [None], [5, 6], [20, 30]]):
        table.add(batch, make_df(*keys))
    for part_file in tmp_path.glob("batch-0000000[14]/part-*"):
        part_file.write_text("made-up damage that would fail any read")
    (tmp_path / "batch-00000002" / "_extent.json").unlink()

    reopened = DistinctTable(spark, tmp_path, COLUMNS, ["key"])
    assert input_partitions(reopened.matching(make_df(9).select("key"), before=6)) == {
        2
    }
    assert input_partitions(
        reopened.matching(make_df(2, None, 30).select("key"), before=6)
    ) == {0, 3, 5}
    assert sorted(collect_rows(reopened.add(6, make_df(-1, 1, 30, 99)))) == [
        (1, "a"),
        (99, "a"),
    ]


def test_keyed_table_lookup_prunes_batches_by_key(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, COLUMNS, ["key"], locate_by=["key"])
    for batch, row in enumerate([(1, "old"), (5, "other"), (1, "new")]):
        table.upsert(batch, create_local_df(spark, [row], COLUMNS))
    result_df = table.read(among=create_local_df(spark, [(1,)], "key int"))
    assert (collect_rows(result_df), input_partitions(result_df)) == (
        [(1, "new")],
        {0, 2},
    )


def test_job_retains_only_scratch_tables_referenced_by_result(spark):
    scratch_paths = []

    @tidy
    def job(spark):
        unused_df, base_df, lookup_df = run_concurrently(
            spark, materialize, [spark.range(1)] * 3
        )
        scratch_paths.extend(map(location, (unused_df, base_df, lookup_df)))
        return base_df.withColumn("looked_up", lookup_df.scalar())

    assert collect_rows(job(spark)) == [(0, 0)]
    assert [path.exists() for path in scratch_paths] == [False, True, True]


def test_scratch_tables_are_deleted_on_scope_exit(spark):
    outer_path = location(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_path = location(materialize(spark.range(3)))
        assert scoped_path.exists()
    assert outer_path.exists() and not scoped_path.exists()


def test_late_events_update_delete_and_restore_trip(spark, tmp_path):
    second_load = at("2017-10-01")
    third_load = at("2018-01-01")
    fourth_load = at("2018-04-01")
    events = [
        *make_trip(1, loaded_at=None),
        make_event(1, "Completed", "10:20", loaded_at=second_load),
        make_event(1, "Completed", "10:25", loaded_at=third_load, transporter_id=8),
        make_event(1, "Completed", "10:30", loaded_at=fourth_load),
        *make_trip(2)[:2],
        *make_trip(2, loaded_at=third_load)[2:],
        *make_trip(2, loaded_at=fourth_load),
    ]
    changes_df = trip_table_upsert(
        spark, write_tables(tmp_path, transport_events=events)
    )
    assert sorted(collect_rows(changes_df)) == [
        (1, 1, "insert", 101, 102, 10),
        (2, 1, "update", 101, 102, 20),
        (3, 1, "delete", None, None, None),
        (3, 2, "insert", 101, 102, 10),
        (4, 1, "insert", 101, 102, 30),
    ]


def upsert(spark, base_dir, events):
    """Run the upsert job on a full event log and check the stored table against a full recompute."""
    inputs = write_tables(base_dir / "in", transport_events=events)
    changes_df = trip_table_upsert(spark, inputs, output_dir=base_dir / "out")
    stored_df = read_trip_table(spark, base_dir / "out")
    assert_same_rows(collect_rows(stored_df), collect_rows(trips_by_id(spark, inputs)))
    return sorted(
        collect_rows(changes_df.select("batch_no", "order_id", "action", "duration"))
    )


def test_incremental_runs_produce_same_batches_as_single_run(spark, tmp_path):
    events = make_trip(1)
    for batch, day in enumerate([None, *LOAD_CUTOFFS], 1):
        events += [
            make_event(
                1, "Completed", f"10:{batch}0", loaded_at=at(f"{day or '23:30'}")
            )
        ]
        changes = upsert(spark, tmp_path, events)
    assert changes == [
        (1, 1, "insert", 10),
        *[(n, 1, "update", 10 * n) for n in (2, 3, 4)],
    ]
    written_files = set((tmp_path / "out").rglob("part-*"))
    assert upsert(spark, tmp_path, events) == changes
    assert set((tmp_path / "out").rglob("part-*")) == written_files


def test_late_rows_for_committed_batch_are_merged_under_its_batch_number(
    spark, tmp_path
):
    events = (
        make_trip(1) + make_trip(9000, loaded_at=at("2999-01-01")) + make_trip(7000)
    )
    assert [row[:2] for row in upsert(spark, tmp_path, events)] == [
        (1, 1),
        (1, 7000),
        (4, 9000),
    ]
    events = (
        events[:-4]
        + make_trip(2, loaded_at=None)
        + make_trip(3)
        + make_trip(5000, loaded_at=at("22:00"))
    )
    events += [*make_trip(9000, completed="10:05"), make_event(1, "Completed", "10:20")]
    assert upsert(spark, tmp_path, events) == [
        (1, 1, "insert", 20),
        *[(1, order_id, "insert", 10) for order_id in (2, 3, 5000)],
        (1, 9000, "insert", 5),
        (4, 9000, "update", 10),
    ]


def test_in_place_source_updates_propagate_to_stored_table(spark, tmp_path):
    before = {1: {"transport_mode": "Bed"}, 9000: {}, 19000: {"transport_mode": "Bed"}}
    after = {
        1: {"transport_mode": "Stretcher"},
        9000: {"current_status": "Canceled"},
        19000: {"request_source": "Bed"},
    }
    for overrides in (before, after):
        events = [
            row
            for order_id, columns in overrides.items()
            for row in make_trip(order_id, **columns)
        ]
        changes = upsert(spark, tmp_path, events)
    assert changes == [(1, 1, "insert", 10), (1, 19000, "insert", 10)]


def test_resumed_upsert_matches_full_recompute_after_each_batch(spark, rough, tmp_path):
    batch_filters = [
        f"loaded_at IS NULL OR loaded_at < '{day}'" for day in LOAD_CUTOFFS
    ] + ["true"]
    expected, previous = [], {}
    for batch, condition in enumerate(batch_filters, 1):
        current = {
            row.order_id: row
            for row in sql_rows(connect(rough, condition), "trips_by_id")
        }
        expected += [
            (batch, order_id, "delete", None, None, None)
            for order_id in previous.keys() - current
        ]
        for order_id, row in current.items() - previous.items():
            action = "update" if order_id in previous else "insert"
            expected.append(
                (batch, order_id, action, row.from_dept, row.to_dept, row.duration)
            )
        previous = current

    with fail_after_batch(batch=2), pytest.raises(RuntimeError, match="power cut"):
        trip_table_upsert(spark, rough, output_dir=tmp_path)
    written_files = set(tmp_path.rglob("part-*"))
    assert_same_rows(
        collect_rows(trip_table_upsert(spark, rough, output_dir=tmp_path)), expected
    )
    assert written_files < set(tmp_path.rglob("part-*"))
