"""Data quality jobs that find event log and lookup issues that drop or distort trips."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardway.operators import audits, trips
from wardway.plans.loading import Loader
from wardway.session import tidy
from wardway.settings import BY_ID, BY_NAME, Settings
from wardway.sources.tables import Inputs, read_table

LOOKUP_KEYS = {
    "location_depts": "location_id",
    "dept_units": "dept",
    "location_hierarchy": "loc_descr",
    "unit_rules": "origin",
}


@tidy
def column_completeness(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Profile the completeness of each column in the event log."""
    return audits.completeness(read_table(spark, inputs, "transport_events"))


@tidy
def trip_attrition(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Report how many requests become trips and how many each rule filters out."""
    loader = Loader(spark, inputs, settings)
    outcomes = trips.request_outcomes(
        loader.events(), loader.department_by_id(), settings
    )
    return audits.outcome_shares(outcomes)


@tidy
def unmatched_location_ids(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """List location ids whose events are dropped because no department or unit matches."""
    loader = Loader(spark, inputs, settings)
    return audits.find_unmatched_ids(loader.events(), loader.location_map())


@tidy
def unmatched_location_names(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_NAME
) -> DataFrame:
    """List location names with no department, and whether a cleaned lookup would match them."""
    loader = Loader(spark, inputs, settings)
    return audits.find_unmatched_names(
        loader.events(), loader.department_by_name(), settings
    )


@tidy
def lookup_key_conflicts(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Report duplicate lookup keys, which cause join fan-out or ambiguous matches."""
    loader = Loader(spark, inputs, settings)

    def report_duplicates(table_name: str) -> DataFrame:
        lookup = (
            loader.rule_matrix()
            if table_name == "unit_rules"
            else loader.table(table_name)
        )
        duplicates = audits.find_duplicate_keys(lookup, LOOKUP_KEYS[table_name])
        return duplicates.select(lit(table_name).alias("table_name"), "*")

    return reduce(DataFrame.union, map(report_duplicates, LOOKUP_KEYS))


@tidy
def handover_audit(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Find completed requests whose transporter changed; by default these produce no trip."""
    return audits.find_handovers(Loader(spark, inputs, settings).events())


@tidy
def overlap_audit(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_NAME
) -> DataFrame:
    """Find trips that end after their transporter acknowledged the next, plus adjacent trips."""
    return audits.find_overlapping_trips(
        Loader(spark, inputs, settings).trips_by_name()
    )


@tidy
def duration_unit_audit(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_NAME
) -> DataFrame:
    """Find name-based trips whose duration is incorrect under the ``legacy_units`` calculation."""
    return audits.find_legacy_unit_errors(
        Loader(spark, inputs, settings).trips_by_name()
    )


@tidy
def profile_reconciliation(
    spark: SparkSession,
    inputs: Inputs | str,
    by_id: Settings = BY_ID,
    by_name: Settings = BY_NAME,
) -> DataFrame:
    """Reconcile id-based and name-based trips by request over their common period."""
    common_period = {
        "start": max(by_id.start, by_name.start),
        "end": min(by_id.end, by_name.end),
    }
    return audits.reconcile_trips(
        Loader(spark, inputs, replace(by_id, **common_period)).trips(),
        Loader(spark, inputs, replace(by_name, **common_period)).trips_by_name(),
    )
