"""Jobs that compare transport demand with transporter supply."""

from pyspark.sql import DataFrame, SparkSession

from wardway.operators import demand, matching, pairs, workforce
from wardway.operators.estimates import finite_estimates
from wardway.plans.loading import Loader
from wardway.session import materialize, tidy
from wardway.settings import BY_ID, Settings
from wardway.sources import sinks
from wardway.sources.tables import Inputs, read_table

_WORK_COLUMNS = ("transporter_id", "acknowledged_at", "completed_at")


@tidy
def weekly_demand_profile(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Summarise transporter demand and trip duration by location and time of week."""
    return demand.weekly_profile(Loader(spark, inputs, settings).trips())


@tidy
def request_wait_times(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Measure how long requests wait for a transporter, by priority and hour opened."""
    return demand.wait_summary(
        demand.request_waits(Loader(spark, inputs, settings).events())
    )


@tidy
def delay_reason_impact(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Summarise reported delays by department and reason, with the minutes until work resumes."""
    loader = Loader(spark, inputs, settings)
    return demand.delay_impact(loader.events(), loader.department_by_id())


@tidy
def peak_concurrent_trips(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Compute peak concurrent trips per hour as a measure of the number of transporters needed."""
    return demand.hourly_peaks(Loader(spark, inputs, settings).trips())


@tidy
def distinct_patients_approx(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Estimate distinct patient and request counts for each hospital, by month and overall."""
    return demand.throughput(read_table(spark, inputs, "transport_events"))


@tidy
def busiest_location_pairs_approx(
    spark: SparkSession, inputs: Inputs | str, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequent room-to-room routes in the raw event log."""
    return demand.dominant_routes(
        read_table(spark, inputs, "transport_events"), min_share
    )


@tidy
def transporter_daily_workload(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Compute each transporter's daily trip count, busy time and utilisation."""
    return workforce.daily_workload(Loader(spark, inputs, settings).trips())


@tidy
def department_flow_balance(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Compare transporter outflow and inflow for each department, by hour of day."""
    loader = Loader(spark, inputs, settings)
    hourly_totals = pairs.pair_totals(loader.trips(), ["hour_assigned"])
    return workforce.flow_balance(loader.with_end_department(hourly_totals))


@tidy
def transporter_repositioning(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Compute idle time and estimated walking time between each transporter's consecutive trips."""
    loader = Loader(spark, inputs, settings)
    trips = loader.reusable_trips(*_WORK_COLUMNS)
    return workforce.repositioning(
        loader.with_end_department(trips), loader.estimates(trips)
    )


@tidy
def transporter_matching(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    output_dir: str | None = None,
    slot_minutes: int = 30,
) -> DataFrame:
    """Match newly available transporters to the next slot's requests, minimising total minutes.

    Writes the assignments to the ``matched_pairs`` table and returns per-slot metrics.
    """
    loader = Loader(spark, inputs, settings)
    trips = loader.reusable_trips(*_WORK_COLUMNS)
    costs = materialize(finite_estimates(loader.estimates(trips)))
    match_result = matching.match_transporters(
        loader.with_end_department(trips), costs, slot_minutes
    )
    sinks.write_table(
        match_result.pairs, sinks.resolve_output_dir(spark, output_dir), "matched_pairs"
    )
    return match_result.slots
