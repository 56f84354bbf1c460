"""Transport demand by location and time, and request wait and delay metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    to_date,
    trunc,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from wardway.functions.clock import HOUR, MINUTE, floor_time, whole_seconds
from wardway.functions.ranking import nulls_last
from wardway.operators.events import (
    LOCATION_ID,
    REQUEST,
    STATUS,
    TIME,
    has_status_sql,
    has_timed_status_sql,
)
from wardway.operators.ordered import exact_quantiles, with_preceding_aggregate
from wardway.operators.pairs import mean_minutes_sql
from wardway.operators.relational import aggregate, lookup_join
from wardway.session import materialize

# 2^14 registers: a standard error under 1% in a sketch of about 16 kB.
SKETCH_PRECISION = 14


def weekly_profile(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts and durations by origin, weekday and hour of assignment."""
    return aggregate(
        trips,
        ["from_dept", "day_assigned", "hour_assigned"],
        trips="count(*)",
        total_minutes=f"sum(duration_seconds) / {MINUTE}",
        mean_ack_to_ip="avg(ack_to_ip)",
        mean_ip_to_completed="avg(ip_to_completed)",
    )


def first_event_intervals(
    events: DataFrame,
    start_status: str,
    end_statuses: Sequence[str],
    detail_cols: Sequence[str],
) -> DataFrame:
    """Measure each request from its first start event to the first end event at or after it.

    Returns the start event's ``detail_cols`` (ties go to the smallest, nulls last), ``opened_at``
    and ``span_seconds``, which is null if the interval never ends. One aggregation resolves nearly
    all requests; only those with end events both before and after the start need an extra join.
    """
    end_time = when(expr(has_status_sql(*end_statuses)), col(TIME))
    start_event = F.min(
        when(col(STATUS) == start_status, nulls_last([TIME, *detail_cols]))
    )
    requests = materialize(
        events.filter(has_timed_status_sql(start_status, *end_statuses))
        .groupBy(REQUEST)
        .agg(
            *[start_event[name].alias(name) for name in detail_cols],
            start_event[TIME].alias("opened_at"),
            F.min(end_time).alias("first_at"),
            F.max(end_time).alias("last_at"),
        )
        .dropna(subset="opened_at")
    )
    needs_join = expr("(first_at < opened_at AND opened_at <= last_at) IS TRUE")
    request_cols = [REQUEST, *detail_cols, "opened_at"]
    # Materialize before grouping so that Spark can split a skewed request key in the join.
    end_events = materialize(
        events.filter(has_timed_status_sql(*end_statuses))
        .select(REQUEST, TIME)
        .join(requests.filter(needs_join).select(request_cols), REQUEST)
        .filter(col(TIME) >= col("opened_at"))
    )
    resolved = end_events.groupBy(request_cols).agg(F.min(TIME).alias("first_at"))
    span_seconds = when(
        expr("first_at >= opened_at"), whole_seconds("opened_at", "first_at")
    )
    intervals = requests.filter(~needs_join).drop("last_at").unionByName(resolved)
    return intervals.select(*request_cols, span_seconds.alias("span_seconds"))


def request_waits(events: DataFrame) -> DataFrame:
    """Return each request's priority, opening time and ``wait_seconds`` until acknowledgement.

    The wait runs from the first Pending event to the first Acknowledged event at or after it.
    """
    waits = first_event_intervals(
        events, "Pending", ["Acknowledged"], ["transport_priority"]
    )
    return waits.withColumnRenamed("span_seconds", "wait_seconds")


def delay_impact(events: DataFrame, departments: DataFrame) -> DataFrame:
    """Aggregate delayed request counts and delay minutes by origin department and reason.

    Each request is counted once, at its first Delayed event, and resumes at its next In Progress or
    Completed event. Unknown origins and missing reasons form their own groups.
    """
    reason = "transport_delay_reason"
    origin = LOCATION_ID.format(end="from")
    delays = first_event_intervals(
        events, "Delayed", ["In Progress", "Completed"], [reason, origin]
    )
    by_location = aggregate(
        delays,
        [f"{origin} AS loc", reason],
        requests="count(*)",
        resumed="count(span_seconds)",
        seconds="sum(span_seconds)",
    )
    return aggregate(
        lookup_join(by_location, departments, ["loc"]),
        ["dept AS from_dept", reason],
        requests="sum(requests)",
        resumed="sum(resumed)",
        total_minutes=f"sum(seconds) / {MINUTE}",
        mean_minutes=mean_minutes_sql("sum(seconds)", "sum(resumed)"),
    )


def wait_summary(waits: DataFrame) -> DataFrame:
    """Compute counts and the exact mean, median and 90th percentile wait by priority and hour."""
    keys = ["transport_priority", "hour_opened"]
    histogram_keys = [
        "transport_priority",
        "hour(opened_at) AS hour_opened",
        "wait_seconds",
    ]
    counts = materialize(aggregate(waits, histogram_keys, requests="count(*)"))
    counts = counts.withColumn("wait", col("wait_seconds") / MINUTE)
    acknowledged_sql = "sum(IF(wait IS NULL, 0, requests))"
    totals = aggregate(
        counts,
        keys,
        requests="sum(requests)",
        acknowledged=acknowledged_sql,
        mean_wait=mean_minutes_sql("sum(wait_seconds * requests)", acknowledged_sql),
    )
    quantiles = {"median_wait": 0.5, "p90_wait": 0.9}
    return lookup_join(
        totals, exact_quantiles(counts, keys, "wait", "requests", quantiles), keys
    )


def hourly_peaks(trips: DataFrame) -> DataFrame:
    """Find the peak concurrent trip count and its time for each hour in which a trip starts.

    Concurrency is the running sum of starts minus ends per timestamp. The start of each hour is
    included as a timestamp, because trips carried over from earlier hours may put the peak there.
    """
    deltas = trips.withColumn(
        "hour_start", floor_time("acknowledged_at", HOUR)
    ).selectExpr(
        "stack(3, acknowledged_at, 1, completed_at, -1, hour_start, 0) AS (instant, change)"
    )
    net_deltas = deltas.groupBy("instant").agg(
        expr("sum(change) AS net"), expr("count_if(change = 1) AS started")
    )
    active_trips = zeroifnull("before") + col("net")
    return (
        with_preceding_aggregate(net_deltas, [], ["instant"], F.sum, "net", "before")
        .groupBy(floor_time("instant", HOUR).alias("hour_start"))
        .agg(
            F.sum("started").alias("trips_started"),
            F.max(active_trips).alias("peak_trips"),
            F.min(struct(-active_trips, "instant"))["instant"].alias("peak_at"),
        )
        .filter("trips_started > 0")
    )


def throughput(log: DataFrame) -> DataFrame:
    """Count rows and approximate distinct patients and requests per hospital, monthly and overall.

    The overall figures merge the monthly HyperLogLog sketches, so the log is read once and only
    sketches are shuffled.
    """

    def build_sketch(name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return hll_sketch_agg(hashed, SKETCH_PRECISION)

    month = format_string("%04d-%02d", year("month"), F.month("month"))
    return (
        log.dropna(subset=["region_name", "transport_date"])
        .groupBy(
            "region_name", trunc(to_date("transport_date"), "month").alias("month")
        )
        .agg(
            count("*").alias("event_rows"),
            build_sketch("pat_id").alias("patients"),
            build_sketch(REQUEST).alias("requests"),
        )
        .withColumn("period", explode(array(month, lit("all"))))
        .groupBy("region_name", "period")
        .agg(
            F.sum("event_rows").alias("event_rows"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("patients"),
            hll_sketch_estimate(hll_union_agg("requests")).alias("requests"),
        )
    )


def dominant_routes(log: DataFrame, min_share: float) -> DataFrame:
    """Find room-to-room routes that account for at least ``min_share`` of the log's rows.

    Counts are exact: they are aggregated map-side, so a sketch would barely reduce the shuffle.
    """
    route_keys = ["transport_from_location_id", "transport_to_location_id"]
    counts = materialize(
        log.dropna(subset=route_keys)
        .groupBy(route_keys)
        .agg(count("*").alias("event_rows"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.select(F.sum("event_rows")).scalar()
    )
    return with_total.filter(col("event_rows") / col("total_rows") >= min_share)
