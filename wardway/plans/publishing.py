"""Jobs that estimate and publish the transit time for every department pair."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, lit

from wardway import folders, schemas
from wardway.operators import estimates, lookups, pairs, periods, trips
from wardway.operators.pairs import PAIR_KEYS
from wardway.operators.relational import aggregate
from wardway.plans import ingest
from wardway.plans.loading import Loader
from wardway.session import materialize, run_concurrently, tidy
from wardway.settings import BY_ID, BY_NAME, Settings
from wardway.sources import incremental, sinks
from wardway.sources.drafts import validate_drafts, rule_cells, unit_rows
from wardway.sources.tables import Inputs, read_table

# The two flat files have different schemas, so they must not overwrite each other.
FLAT_FILE = "predicted_transit_times"
NAMED_FLAT_FILE = "predicted_transit_times_by_name"
RUN_REPORT = "run_report"

_RUN_COLUMNS = [*PAIR_KEYS, "trips", "method", "estimate"]


@tidy
def pair_estimates(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Return the mean, shortest path, estimate and estimation method for each department pair."""
    loader = Loader(spark, inputs, settings)
    return loader.estimates(loader.trips())


@tidy
def estimates_by_id(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish the estimated minutes and the transporter's end department per department pair.

    This is the main job. It writes ``predicted_transit_times <run date>.csv``; a rerun overwrites
    only the file for that date.
    """
    estimates_df = materialize(_labelled_estimates(Loader(spark, inputs, settings)))
    sinks.write_dated_csv(
        estimates_df, sinks.resolve_output_dir(spark, output_dir), FLAT_FILE, run_date
    )
    return estimates_df


@tidy
def estimates_from_mapping_workbook(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    output_dir: str | None = None,
    run_date: date | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """Publish the id-based estimates using the units and rules from one mapping workbook.

    ``file_name`` defaults to the last valid workbook in name order, so a new draft of the manually
    maintained sheets takes effect as soon as it is saved. A valid workbook has both sheets, a
    department with a unit and a labelled rule. Invalid workbooks are listed in
    ``unusable_workbooks <run date>``. The job fails before writing any output if the requested
    workbook is invalid or no valid workbook is found.
    """
    folder = sinks.resolve_output_dir(spark, output_dir)
    run_date = run_date or date.today()
    workbooks, sheet_parsers = read_table(spark, inputs, "mapping_workbooks"), (
        unit_rows,
        rule_cells,
    )
    if file_name is not None:
        workbooks = workbooks.filter(col("file_name") == file_name)
    units, rules = run_concurrently(
        spark, lambda parse: materialize(parse(workbooks)), sheet_parsers
    )
    validation_df = materialize(validate_drafts(units, rules))
    candidate = validation_df.orderBy(isnotnull("problem"), desc("file_name")).first()
    selected_file, error = candidate or (
        file_name or "mapping_workbooks",
        "found no such workbook",
    )
    if error:
        raise LookupError(f"{selected_file}: {error}")
    invalid_df = validation_df.dropna(subset="problem")
    sinks.write_table(
        invalid_df, folder, sinks.dated_name("unusable_workbooks", run_date)
    )
    is_selected_file = col("file_name").eqNullSafe(selected_file)
    units = units.filter(is_selected_file).select(schemas.DEPT_UNITS.names)
    rules = rules.filter(is_selected_file).select("from_unit", "to_unit", "final_dest")

    loader = Loader(spark, inputs, settings, dept_units=units)
    estimates_df = loader.estimates(loader.assemble_trips())
    labelled_df = materialize(
        estimates.label_estimates(estimates_df, units, rules, settings)
    )
    sinks.write_dated_csv(labelled_df, folder, FLAT_FILE, run_date)
    return labelled_df


@tidy
def estimates_csv_export(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the flat file, dated with the period's end date, and return its contents as text."""
    return export_flat_file(spark, inputs, settings, output_dir, run_date=settings.end)


@tidy
def export_flat_file(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write the id-based flat file, dated today by default, and return its contents as text."""
    estimates_df = _labelled_estimates(Loader(spark, inputs, settings))
    path = sinks.write_dated_csv(
        estimates_df, sinks.resolve_output_dir(spark, output_dir), FLAT_FILE, run_date
    )
    return sinks.read_csv_text(spark, path, estimates_df.columns)


@tidy
def estimates_by_name(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_NAME,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish the estimated minutes of one-way patient trips for each pair of department names.

    Writes ``predicted_transit_times_by_name <run date>.csv`` along with a report of history
    coverage and path error.
    """
    trips_df = Loader(spark, inputs, settings).trips_by_name()
    return _publish_by_name(
        trips_df, settings, sinks.resolve_output_dir(spark, output_dir), run_date
    )


@tidy
def estimates_from_snapshots(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_NAME,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish the name-based estimates from workbook snapshots and CSV location lists.

    Snapshots are not filtered by region or period. In addition to the ``estimates_by_name``
    outputs, the ingested rows and the list of skipped files are written to ``loaded <run date>``.
    """
    folder = sinks.resolve_output_dir(spark, output_dir)
    run_date = run_date or date.today()
    ingest_dir = folders.join(folder, sinks.dated_name("loaded", run_date))
    ingest_jobs = [ingest.snapshot_workbook_load, ingest.hierarchy_csv_load]
    snapshots, hierarchy = run_concurrently(
        spark, lambda job: job(spark, inputs, ingest_dir), ingest_jobs
    )
    events = snapshots.dropna(subset="transport_request_id")
    departments = lookups.department_by_name(hierarchy, settings)
    trips_df = trips.trips_by_name(events, departments, settings)
    return _publish_by_name(trips_df, settings, folder, run_date)


@tidy
def legacy_estimate_drift(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_NAME
) -> DataFrame:
    """Compare each name-based estimate with the result of the ``legacy_units`` calculation.

    This lets a migrating site reproduce its old table and see which pairs change. An estimate is
    null if either department has no supported pairs under that calculation.
    """
    loader = Loader(spark, inputs, settings)
    trips_df = trips.travelled_by_name(
        loader.events(), loader.department_by_name(), settings
    )
    variants_df = trips_df.selectExpr("*", "explode(array(false, true)) AS legacy")
    durations_df = trips.with_whole_durations(variants_df, col("legacy"))
    totals = materialize(pairs.pair_totals(durations_df, ["legacy"]))
    return aggregate(
        estimates.estimate_pairs(totals, settings, ["legacy"]),
        PAIR_KEYS,
        transit_time_pred="max(estimate) FILTER (WHERE NOT legacy)",
        legacy_transit_time_pred="max(estimate) FILTER (WHERE legacy)",
    )


@tidy
def estimates_all_regions(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = replace(BY_ID, region=None),
    output_dir: str | None = None,
) -> DataFrame:
    """Compute estimates for all hospitals in a single pass, each from its own trips.

    Writes ``estimates_by_region``, partitioned by region. If ``settings`` specifies a region, only
    that partition is computed and overwritten.
    """
    group_keys = ["region_name"]
    regional_trips = Loader(spark, inputs, settings).assemble_trips(group_keys)
    totals = materialize(pairs.pair_totals(regional_trips, group_keys))
    estimates_df = materialize(
        estimates.estimate_pairs(totals, settings, group_keys).select(
            *group_keys, *_RUN_COLUMNS
        )
    )
    folder = sinks.resolve_output_dir(spark, output_dir)
    table_name = "estimates_by_region"
    if settings.region is None:
        sinks.write_table(estimates_df, folder, table_name, partition_by="region_name")
    else:
        sinks.write_partition(
            estimates_df, folder, table_name, "region_name", settings.region
        )
    return estimates_df


@tidy
def estimates_monthly_backfill(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    output_dir: str | None = None,
    run_dates: Sequence[date] = (date(2018, 6, 1), date(2018, 7, 1), date(2018, 8, 1)),
) -> DataFrame:
    """Backfill the estimates for each run date using a twelve-month lookback window.

    Writes ``estimate_runs/<run date>`` for each date. A rerun skips dates whose write completed
    and computes the rest in a single pass over the event log. The job fails if the output
    directory was written with different settings.
    """
    folder = folders.join(sinks.resolve_output_dir(spark, output_dir), "estimate_runs")
    sinks.claim_output_dir(spark, folder, settings.estimate_rules())
    paths = {day: folders.join(folder, day.isoformat()) for day in run_dates}
    pending_dates = [
        day for day, path in paths.items() if not folders.is_write_complete(spark, path)
    ]
    if pending_dates:
        runs = _estimate_runs(Loader(spark, inputs, settings), pending_dates)

        def write_run(day: date) -> None:
            sinks.write_table(
                runs.filter(col("run_date") == day), folder, day.isoformat()
            )

        run_concurrently(spark, write_run, pending_dates)
    return spark.read.parquet(*paths.values())


@tidy
def estimate_table_merge(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    output_dir: str | None = None,
    published_date: date = date(2018, 7, 1),
    run_date: date = date(2018, 8, 1),
) -> DataFrame:
    """Merge a new run into the ``published_estimates`` table and return the diff.

    The ``published_date`` run is merged first, unless the table already contains it. Each merge is
    atomic and idempotent. The job fails if the table was written with different settings.
    """
    if published_date >= run_date:
        raise ValueError("the fresh run must be later than the published one")
    folder = folders.join(
        sinks.resolve_output_dir(spark, output_dir), "published_estimates"
    )
    sinks.claim_output_dir(spark, folder, settings.estimate_rules())
    schema = "from_dept bigint, to_dept bigint, estimate double"
    table = incremental.KeyedTable(spark, folder, schema, PAIR_KEYS)
    batch_ids = {day: int(f"{day:%Y%m%d}") for day in (published_date, run_date)}
    pending_dates = [
        day for day, batch_id in batch_ids.items() if table.needs(batch_id)
    ]
    if pending_dates:
        runs = _estimate_runs(Loader(spark, inputs, settings), pending_dates)
        for day in pending_dates:
            table.replace(
                batch_ids[day], table.read(), runs.filter(col("run_date") == day)
            )

    old_df = table.read(before=batch_ids[run_date])
    new_df = table.read(before=batch_ids[run_date] + 1)
    return incremental.diff_by_key(old_df, new_df, PAIR_KEYS).selectExpr(
        *PAIR_KEYS,
        "action",
        "old.estimate AS old_estimate",
        "new.estimate AS new_estimate",
    )


def _labelled_estimates(loader: Loader) -> DataFrame:
    units = loader.table("dept_units")
    rules = loader.rules()
    return estimates.label_estimates(
        loader.estimates(loader.trips()), units, rules, loader.settings
    )


def _publish_by_name(
    trips_df: DataFrame, settings: Settings, folder: str, run_date: date | None
) -> DataFrame:
    run_date = run_date or date.today()
    totals = materialize(pairs.pair_totals(trips_df))
    estimates_df = materialize(estimates.estimate_pairs(totals, settings))
    output_df = estimates_df.select(
        *PAIR_KEYS, col("estimate").alias("transit_time_pred")
    )
    sinks.write_dated_csv(output_df, folder, NAMED_FLAT_FILE, run_date)

    coverage = pairs.history_coverage(totals, settings)
    path_error = estimates.path_error(estimates_df)
    report = coverage.first().asDict() | path_error.first().asDict()
    sinks.write_document(
        estimates_df.sparkSession,
        report,
        folder,
        sinks.dated_name(RUN_REPORT, run_date),
    )
    return output_df


def _estimate_runs(loader: Loader, run_dates: Sequence[date]) -> DataFrame:
    lookback_windows = [(_one_year_before(day), day) for day in run_dates]
    events = loader.table("transport_events")
    departments = loader.department_by_id()
    totals = materialize(
        periods.totals_by_period(events, departments, loader.settings, lookback_windows)
    )
    run_date = lit(list(run_dates))[col("period")].alias("run_date")
    runs = estimates.estimate_pairs(totals, loader.settings, ["period"])
    return materialize(runs.select(run_date, *_RUN_COLUMNS))


def _one_year_before(day: date) -> date:
    is_leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - 1, day=28 if is_leap_day else day.day)
