"""Tests for the command-line interface."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq

from tests.builders import make_trip, write_tables
from wardway import BY_ID, BY_NAME, cli
from wardway.streaming.feed import MicroBatchConfig


def parse_job_arguments(command_line):
    options = vars(cli.build_parser().parse_args(command_line.split()))
    return cli.job_arguments(cli.JOBS[options["job"]], options)


def test_help_lists_every_job():
    assert all(name in cli.build_parser().format_help() for name in cli.JOBS)


def test_parses_options_into_typed_arguments():
    command_line = "estimates_monthly_backfill --min-trips 3 --directed --run-dates 2018-01-01 2018-02-01"
    assert parse_job_arguments(command_line) == {
        "settings": replace(BY_ID, min_trips=3, directed=True),
        "output_dir": None,
        "run_dates": [date(2018, 1, 1), date(2018, 2, 1)],
    }
    assert parse_job_arguments("path_mape --by-name-token WING") == {
        "by_id": BY_ID,
        "by_name": replace(BY_NAME, token="WING"),
    }
    assert parse_job_arguments("stream_trips --files-per-batch 2")[
        "pace"
    ] == MicroBatchConfig(files_per_batch=2)


def test_estimates_by_id_runs_from_cli(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", transport_events=make_trip(1, region_name="North")
    )
    cli.main(
        f"estimates_by_id --data {input_dir} --region North --min-trips 1 --same-dept-minutes 3"
        f" --output-dir {tmp_path} --run-date 2018-07-01 --save {tmp_path}".split()
    )
    saved = pq.read_table(tmp_path / "estimates_by_id_result")
    assert sorted(saved["avg_ip_to_complete"].to_pylist()) == [3, 3, 10, 10]
    assert (tmp_path / "predicted_transit_times 2018-07-01.csv" / "_SUCCESS").exists()
