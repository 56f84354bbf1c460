"""Statistics for ordered department pairs.

After ``pair_totals``, table size depends on the number of departments rather than the size of the
log. Partial aggregation before the shuffle keeps high-volume routes from becoming hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, desc, expr, lit, try_divide

from wardway.functions.clock import MINUTE
from wardway.functions.names import title_case
from wardway.operators.ordered import with_row_number
from wardway.operators.relational import aggregate
from wardway.session import materialize
from wardway.settings import Settings

PAIR_KEYS = ["from_dept", "to_dept"]


def mean_minutes_sql(total_seconds: str, trip_count: str) -> str:
    """Build SQL for mean minutes from exact integer totals, so summation order has no effect."""
    return f"try_divide({total_seconds}, {trip_count} * {MINUTE})"


def is_supported_sql(settings: Settings) -> str:
    """Build a SQL predicate that checks whether a pair has enough trips for a reliable mean."""
    return f"trips >= {settings.min_trips:d}"


def pair_totals(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``trips``, ``total_seconds`` and ``avg_time`` per ordered pair and ``by`` group."""
    return _aggregate_totals(trips, by, "count(*)", "sum(duration_seconds)")


def merge_totals(partial_totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial ``pair_totals`` results, such as monthly totals."""
    return _aggregate_totals(partial_totals, by, "sum(trips)", "sum(total_seconds)")


def rank_pairs(totals: DataFrame, settings: Settings) -> DataFrame:
    """Flag supported pairs and rank all pairs by descending trip count."""
    flagged = totals.selectExpr(
        *PAIR_KEYS, "trips", "avg_time", f"{is_supported_sql(settings)} AS supported"
    )
    return with_row_number(flagged, [desc("trips"), *PAIR_KEYS], "busy_rank")


def compare_undisturbed(trips: DataFrame) -> DataFrame:
    """Compare each pair's count and mean with those of its one-way patient trips without holds."""
    undisturbed = "FILTER (WHERE transport_type = 'Patient' AND round_trip_yn IS NULL AND holds = 0)"
    total, count = "sum(duration_seconds)", "count(*)"
    return aggregate(
        trips,
        PAIR_KEYS,
        trips=count,
        avg_time=mean_minutes_sql(total, count),
        undisturbed_trips=f"{count} {undisturbed}",
        undisturbed_avg_time=mean_minutes_sql(
            f"{total} {undisturbed}", f"{count} {undisturbed}"
        ),
    )


def history_coverage(totals: DataFrame, settings: Settings) -> DataFrame:
    """Return a one-row summary with the fraction of trips (not pairs) on supported pairs."""
    counts = totals.selectExpr(
        "coalesce(sum(trips), 0) AS trips",
        "count(*) AS pairs",
        f"count_if({is_supported_sql(settings)}) AS supported_pairs",
        f"coalesce(sum(trips) FILTER (WHERE {is_supported_sql(settings)}), 0) AS supported_trips",
    )
    return counts.withColumn("coverage", try_divide("supported_trips", "trips"))


def duration_histogram(trips: DataFrame, width: int = 1) -> DataFrame:
    """Count trips per route and duration bin, and include the route's mean duration.

    Bins are ``width`` minutes wide, centred on multiples of the width and closed on the right.
    """
    width_seconds = width * MINUTE
    center = expr(
        f"ceil((duration_seconds - {width_seconds // 2:d}) / {width_seconds:d}) * {width:d}"
    )
    bins = pair_totals(trips.withColumn("bin_center", center), ["bin_center"])
    # The window runs over a route's aggregated bins, not its individual trips.
    window = "OVER (PARTITION BY from_dept, to_dept)"
    route_mean = mean_minutes_sql(
        f"sum(total_seconds) {window}", f"sum(trips) {window}"
    )
    return bins.selectExpr(
        *PAIR_KEYS, "bin_center", "trips", f"{route_mean} AS route_mean"
    )


def duration_quantiles(trips: DataFrame, settings: Settings) -> DataFrame:
    """Approximate the p50, p90 and p99 duration per supported pair, within 0.1% rank error."""
    quantiles = "percentile_approx(duration, array(0.5, 0.9, 0.99), 1000)"
    return (
        aggregate(trips, PAIR_KEYS, trips="count(*)", q=quantiles)
        .filter(is_supported_sql(settings))
        .selectExpr(*PAIR_KEYS, "trips", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def select_route(
    trips: DataFrame, origin: str | None, destination: str | None
) -> DataFrame:
    """Filter trips by ``origin`` and ``destination``. Pass None to skip either filter."""
    for name, dept in zip(PAIR_KEYS, (origin, destination)):
        if dept is not None:
            trips = trips.filter(col(name) == dept)
    return trips


def titled_histograms(trips: DataFrame) -> DataFrame:
    """Count name-based trips per route and whole-minute duration, and add a route chart title."""
    title = concat(title_case("from_dept"), lit(" to "), title_case("to_dept"))
    return aggregate(trips, [*PAIR_KEYS, "duration"], trips="count(*)").withColumn(
        "title", title
    )


def unsupported_departments(totals: DataFrame, settings: Settings) -> DataFrame:
    """Return departments that have trips but no supported pair, and therefore no estimates."""
    endpoints = totals.selectExpr(
        "stack(2, from_dept, trips, 0L, to_dept, 0L, trips) AS (dept, leaving, arriving)",
        "trips",
    )
    return aggregate(
        endpoints,
        ["dept"],
        trips_from="sum(leaving)",
        trips_to="sum(arriving)",
        best_pair_trips="max(trips)",
    ).filter(col("best_pair_trips") < settings.min_trips)


def compare_directions(totals: DataFrame, settings: Settings) -> DataFrame:
    """Return per-direction statistics and the ratio of means for routes supported both ways."""
    forward = "FILTER (WHERE from_dept < to_dept)"
    reverse = "FILTER (WHERE from_dept > to_dept)"
    routes = aggregate(
        totals.filter(is_supported_sql(settings)),
        [
            "least(from_dept, to_dept) AS dept_a",
            "greatest(from_dept, to_dept) AS dept_b",
        ],
        trips_ab=f"max(trips) {forward}",
        avg_ab=f"max(avg_time) {forward}",
        trips_ba=f"max(trips) {reverse}",
        avg_ba=f"max(avg_time) {reverse}",
    )
    ratio = expr("greatest(avg_ab, avg_ba) / least(avg_ab, avg_ba)")
    return routes.dropna().withColumn("ratio", ratio)


def intra_department_means(trips: DataFrame) -> DataFrame:
    """Compute the mean duration of intra-department trips, per department and overall."""
    totals = materialize(pair_totals(trips.filter("from_dept = to_dept")))
    overall_mean = totals.selectExpr(
        mean_minutes_sql("sum(total_seconds)", "sum(trips)")
    ).scalar()
    dept_means = totals.selectExpr("from_dept AS dept", "trips", "avg_time")
    return dept_means.withColumn("overall_avg_time", overall_mean)


def _aggregate_totals(
    df: DataFrame, by: Sequence[str], count: str, total: str
) -> DataFrame:
    mean = mean_minutes_sql(total, count)
    return aggregate(
        df, [*by, *PAIR_KEYS], trips=count, total_seconds=total, avg_time=mean
    )
