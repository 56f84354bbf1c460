-- uses: trips_by_id
WITH edges AS (
  SELECT transporter_id, acknowledged_at::DATE AS work_day,
    unnest([epoch_us(acknowledged_at), epoch_us(completed_at)]) AS micros, unnest([1, -1]) AS change
  FROM trips_by_id WHERE transporter_id IS NOT NULL
), stretches AS (
  SELECT *, sum(change) OVER day_order AS under_way, lead(micros) OVER day_order - micros AS length
  FROM edges
  WINDOW day_order AS (PARTITION BY transporter_id, work_day ORDER BY micros)
)
SELECT transporter_id, work_day, count(*) // 2 AS trips,
  sum(length) FILTER (under_way > 0) / 60e6 AS busy_minutes, sum(length) / 60e6 AS span_minutes,
  busy_minutes / span_minutes AS utilisation
FROM stretches
GROUP BY transporter_id, work_day
