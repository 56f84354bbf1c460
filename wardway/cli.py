"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date
from types import ModuleType, NoneType
from typing import get_args, get_origin

from wardway.plans import (
    enrichment,
    graphs,
    ingest,
    modelling,
    publishing,
    quality,
    routes,
    staffing,
    trip_tables,
)
from wardway.session import build_session
from wardway.sources import readers, sinks
from wardway.sources.tables import Inputs, Reader
from wardway.streaming import activity, archive, live_trips, requests

_BATCH_MODULES = (
    publishing,
    ingest,
    enrichment,
    trip_tables,
    routes,
    graphs,
    quality,
    modelling,
    staffing,
)
_STREAMING_MODULES = (archive, requests, live_trips, activity)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public ``(spark, inputs, ...)`` functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "inputs"]
    }


JOBS = discover_jobs(*_BATCH_MODULES, *_STREAMING_MODULES)

_TABLE_HELP = (
    "read a table from elsewhere than --data. SOURCE is a Parquet path, catalog:NAME, csv:PATH,"
    " mixed-csv:PATH, files:PATTERN, sheet:PATH[#SHEET], matrix:PATH[#SHEET[#RANGE]] or"
    " jdbc:ADDRESS#TABLE[#SPLIT_COLUMN]"
)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the job selected on the command line and show or save its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardway").setLevel(logging.INFO)
    job = jobs[options["job"]]
    inputs = Inputs(options["data"], dict(options["table"]), options["trip_store"])
    result_df = job(build_session(), inputs, **job_arguments(job, options))
    if result_df is not None and options["save"]:
        sinks.write_table(result_df, options["save"], f"{options['job']}_result")
    elif result_df is not None:
        result_df.show(options["show"], truncate=False)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("wardway", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument(
            "--data", metavar="FOLDER", help="folder of <table>.parquet inputs"
        )
        subparser.add_argument(
            "--table",
            action="append",
            default=[],
            type=parse_source,
            metavar="NAME=SOURCE",
            help=_TABLE_HELP,
        )
        subparser.add_argument(
            "--trip-store", metavar="FOLDER", help="reuse what store_trips wrote"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="store the result there as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
        for parameter, prefix in _parameters(job):
            if is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(subparser, prefix + field.name, field.type, default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def job_arguments(job: Callable, options: dict) -> dict:
    """Convert parsed options to the job's keyword arguments."""
    kwargs = {}
    for parameter, prefix in _parameters(job):
        if is_dataclass(parameter.default):
            field_names = [field.name for field in fields(parameter.default)]
            overrides = {name: options[prefix + name] for name in field_names}
            kwargs[parameter.name] = replace(parameter.default, **overrides)
        else:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs


def parse_source(text: str) -> tuple[str, str | Reader]:
    """Parse a ``--table`` value into a table name and its reader or Parquet path."""
    name, source = text.split("=", 1)
    scheme, _, location = source.partition(":")
    if scheme == "jdbc":
        return name, readers.DatabaseTable(*source.split("#"))
    reader_cls = {
        "catalog": readers.CatalogTable,
        "csv": readers.CsvTable,
        "mixed-csv": readers.MixedCsvTable,
        "files": readers.Files,
        "sheet": readers.WorkbookSheet,
        "matrix": readers.WorkbookMatrix,
    }.get(scheme)
    return name, reader_cls(*location.split("#")) if reader_cls else source


def _parameters(job: Callable) -> list[tuple[inspect.Parameter, str]]:
    """Return job-specific parameters, each with a prefix that prevents option name collisions."""
    params = list(inspect.signature(job).parameters.values())[2:]
    return [
        (param, "" if param.name in ("settings", "pace") else f"{param.name}_")
        for param in params
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    value_type = next(
        (arg for arg in get_args(annotation) if arg is not NoneType), annotation
    )
    if value_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": date.fromisoformat if value_type is date else value_type,
            "nargs": "+" if get_origin(annotation) in (tuple, Sequence) else None,
        }
    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": default, "help": "default: %(default)s"}
    parser.add_argument("--" + name.replace("_", "-"), **kwargs)
