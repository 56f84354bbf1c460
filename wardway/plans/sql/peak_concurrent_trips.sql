-- uses: trips_by_id
WITH instants AS (
  SELECT DISTINCT unnest([acknowledged_at, date_trunc('hour', acknowledged_at)]) AS instant
  FROM trips_by_id
), levels AS (
  SELECT instant, count(order_id) AS under_way,
    count(*) FILTER (acknowledged_at = instant) AS started
  FROM instants LEFT JOIN trips_by_id ON acknowledged_at <= instant AND instant < completed_at
  GROUP BY instant
)
SELECT date_trunc('hour', instant) AS hour_start, sum(started)::BIGINT AS trips_started,
  max(under_way) AS peak_trips, first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
GROUP BY 1
