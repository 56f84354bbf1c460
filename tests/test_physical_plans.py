"""Test the physical plan properties that keep jobs efficient on a large event log."""

import re
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id

from tests.builders import (
    make_event,
    make_file_rows,
    make_trip,
    make_workbook,
    write_tables,
)
from tests.support import (
    NO_COALESCE_CONF,
    TABLE_NAMES,
    assert_matches_sql,
    configured,
    with_read_counter,
    collect_rows,
)
from wardway import BY_ID, Inputs, schemas, statements
from wardway.cli import JOBS
from wardway.operators import audits
from wardway.plans import publishing, routes, trip_tables
from wardway.session import new_shared_path
from wardway.sources import workbooks
from wardway.sources.tables import read_table

REQUEST_SHUFFLE = "Exchange hashpartitioning(transport_request_id"


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", [trip_tables.trips_by_id, trip_tables.trips_by_name])
def test_trips_use_one_filtered_scan_and_one_shuffle_with_partial_aggregation(
    spark, sample, plan_of, job
):
    plan = plan_of(job(spark, sample))
    (scan,) = [line for line in plan.splitlines() if "transport_events.parquet" in line]
    assert (
        "EqualTo(region_name,Main Region)" in scan and "LessThan(transport_date" in scan
    )
    assert "pat_id" not in scan
    assert plan.count(REQUEST_SHUFFLE) == 1
    assert "partial_min" in plan.split(REQUEST_SHUFFLE)[1].splitlines()[1]
    assert not re.search("Window|Python|Cartesian|NestedLoop", plan)


def test_jobs_reuse_trip_store_built_with_same_rules(spark, rough, duck, tmp_path):
    trip_tables.store_trips(spark, rough, output_dir=tmp_path)
    store_only_inputs = Inputs(trip_store=str(tmp_path))
    for name in ("pair_stats_undisturbed", "model_frame"):
        assert_matches_sql(
            JOBS[name](spark, store_only_inputs), duck, statements.load(name)
        )
    with pytest.raises(LookupError, match="transport_events"):
        routes.pair_stats(spark, store_only_inputs, replace(BY_ID, patients_only=True))


def test_stale_trip_store_is_ignored_after_event_log_changes(spark, tmp_path, caplog):
    input_dir = write_tables(tmp_path / "in", transport_events=make_trip(1))
    trip_tables.store_trips(spark, input_dir, output_dir=tmp_path)
    inputs = Inputs(input_dir, trip_store=str(tmp_path))
    assert "stored_trips" in trip_tables.trips_by_id(spark, inputs).inputFiles()[0]
    write_tables(tmp_path / "in", transport_events=make_trip(1) + make_trip(2))
    assert trip_tables.trips_by_id(spark, inputs).count() == 2
    assert "other settings or inputs" in caplog.text


def test_validation_scans_full_rows_once_and_spreads_skewed_duplicates_across_partitions(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in", transport_events=[make_event(1, "Pending", "10:00")]
    )
    single_event_df = read_table(spark, input_dir, "transport_events")
    duplicates_df = single_event_df.withColumn(
        "n", explode(sequence(lit(1), lit(200_000)))
    ).drop("n")
    duplicates_df.write.parquet(f"{tmp_path}/log")
    rows_read = spark.sparkContext.accumulator(0)
    events_df = with_read_counter(spark.read.parquet(f"{tmp_path}/log"), rows_read)
    with configured(
        spark, NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        locations_df = read_table(spark, input_dir, "location_depts")
        classified_df = audits.classify_rows(events_df, locations_df)
        histogram_rows_read = rows_read.value
        partition_counts_df = classified_df.groupBy(
            spark_partition_id(), *classified_df.columns
        ).count()
        counts = [(row.outcome, row["count"]) for row in partition_counts_df.collect()]
    assert rows_read.value - histogram_rows_read == histogram_rows_read == 200_000
    assert ("accepted", 1) in counts and sum(count for _, count in counts) == 200_000
    assert max(count for _, count in counts) <= 100_000


def test_validation_shuffles_unskewed_log_once(spark, sample, plan_of):
    events_df, locations_df = (
        read_table(spark, sample, name)
        for name in ("transport_events", "location_depts")
    )
    plan = plan_of(audits.classify_rows(events_df, locations_df))
    assert len(re.findall(r"Exchange hashpartitioning\(.*event#", plan)) == 1


def test_well_partitioned_workbooks_are_parsed_without_shuffle(
    spark, tmp_path, plan_of
):
    workbook_rows = make_file_rows(
        **{
            f"book{number}": make_workbook({"A": [["dept"], [number]]})
            for number in range(8)
        }
    )
    single_file_df = read_table(
        spark,
        write_tables(tmp_path, mapping_workbooks=workbook_rows),
        "mapping_workbooks",
    )
    single_file_df.repartition(8).write.parquet(f"{tmp_path}/split")
    multi_file_df = spark.read.parquet(f"{tmp_path}/split")
    status_tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(status_tracker.getJobIdsForGroup())
    plans = [
        plan_of(workbooks.read_sheet_rows(df, schemas.DEPT_UNITS))
        for df in (single_file_df, multi_file_df)
    ]
    assert ["Exchange" in plan for plan in plans] == [True, False]
    assert set(status_tracker.getJobIdsForGroup()) <= job_ids_before


def test_main_job_works_with_auto_broadcast_and_ansi_mode_disabled(spark, rough, duck):
    config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.ansi.enabled": "false",
    }
    with configured(spark, config):
        estimates_df = publishing.estimates_by_id(spark, rough)
        assert_matches_sql(estimates_df, duck, statements.load("estimates_by_id"))


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(config):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=config, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert new_shared_path(configured_session, "x").startswith(
        "hdfs:///scratch/wardway-x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_path(make_cluster_session({}), "x")


@pytest.mark.parametrize(
    "name, rows",
    [
        ("estimates_by_id", []),
        ("transporter_matching", []),
        ("stream_overdue_requests", []),
        (
            "history_coverage",
            [("by_id", 0, 0, 0, 0, None), ("by_name", 0, 0, 0, 0, None)],
        ),
        ("model_comparison", [(0, 0, 0, None, None, None)]),
    ],
)
def test_empty_inputs_give_empty_results(spark, tmp_path, name, rows):
    input_dir = write_tables(tmp_path, **dict.fromkeys(TABLE_NAMES, ()))
    assert collect_rows(JOBS[name](spark, input_dir)) == rows
