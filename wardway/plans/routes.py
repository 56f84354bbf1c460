"""Jobs that compute historical trip statistics for each department pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardway.operators import estimates, pairs
from wardway.plans.loading import Loader
from wardway.session import materialize, run_concurrently, tidy
from wardway.settings import BY_ID, BY_NAME, Settings
from wardway.sources.tables import Inputs


@tidy
def pair_stats(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Return the trip count and mean duration per department pair, ranked busiest first."""
    totals = materialize(pairs.pair_totals(Loader(spark, inputs, settings).trips()))
    return pairs.rank_pairs(totals, settings)


@tidy
def pair_stats_undisturbed(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Compare pair means for all trips with those for one-way patient trips without holds."""
    return pairs.compare_undisturbed(Loader(spark, inputs, settings).trips())


@tidy
def duration_histogram(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_ID,
    width: int = 1,
) -> DataFrame:
    """Compute a histogram of trip durations in minutes for each route."""
    return pairs.duration_histogram(Loader(spark, inputs, settings).trips(), width)


@tidy
def named_route_histograms(
    spark: SparkSession,
    inputs: Inputs | str,
    settings: Settings = BY_NAME,
    origin: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Return trip counts in one-minute bins, with chart titles, for one or all named routes."""
    trips = Loader(spark, inputs, settings).trips_by_name()
    return pairs.titled_histograms(pairs.select_route(trips, origin, destination))


@tidy
def route_quantiles_approx(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Compute approximate quantiles per supported route to show typical and tail durations."""
    return pairs.duration_quantiles(Loader(spark, inputs, settings).trips(), settings)


@tidy
def route_asymmetry(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Compare both directions of each route to check whether paths can be treated as undirected."""
    totals = pairs.pair_totals(Loader(spark, inputs, settings).trips())
    return pairs.compare_directions(totals, settings)


@tidy
def same_dept_calibration(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """Compute mean intra-department trip durations for calibrating ``same_dept_minutes``."""
    return pairs.intra_department_means(Loader(spark, inputs, settings).trips())


@tidy
def departments_without_estimates(
    spark: SparkSession, inputs: Inputs | str, settings: Settings = BY_ID
) -> DataFrame:
    """List departments that have trips but no pair with enough of them to produce estimates."""
    totals = pairs.pair_totals(Loader(spark, inputs, settings).trips())
    return pairs.unsupported_departments(totals, settings)


@tidy
def history_coverage(
    spark: SparkSession,
    inputs: Inputs | str,
    by_id: Settings = BY_ID,
    by_name: Settings = BY_NAME,
) -> DataFrame:
    """Compute the share of id-based and of name-based trips on pairs with enough history."""
    return _union_profiles(
        *[
            pairs.history_coverage(pairs.pair_totals(trips), loader.settings)
            for loader, trips in _load_both_profiles(spark, inputs, by_id, by_name)
        ]
    )


@tidy
def path_mape(
    spark: SparkSession,
    inputs: Inputs | str,
    by_id: Settings = BY_ID,
    by_name: Settings = BY_NAME,
) -> DataFrame:
    """Measure how much shortest paths underestimate the observed pair means, for both profiles."""
    profiles = _load_both_profiles(spark, inputs, by_id, by_name)
    profile_estimates = run_concurrently(
        spark, lambda profile: Loader.estimates(*profile), profiles
    )
    return _union_profiles(*map(estimates.path_error, profile_estimates))


def _load_both_profiles(
    spark: SparkSession, inputs: Inputs | str, by_id: Settings, by_name: Settings
) -> list[tuple[Loader, DataFrame]]:
    id_loader = Loader(spark, inputs, by_id)
    name_loader = Loader(spark, inputs, by_name)
    return [(id_loader, id_loader.trips()), (name_loader, name_loader.trips_by_name())]


def _union_profiles(by_id: DataFrame, by_name: DataFrame) -> DataFrame:
    return by_id.select(lit("by_id").alias("profile"), "*").union(
        by_name.select(lit("by_name"), "*")
    )
