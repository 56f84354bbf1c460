-- uses: event_extract
WITH timed AS (
  SELECT transport_request_id AS order_id, assignment_status AS status,
    event_instant_local_dttm AS moment, transport_priority
  FROM event_extract WHERE moment IS NOT NULL
), waits AS (
  SELECT transport_priority, hour(moment)::INT AS hour_opened,
    date_sub('second', moment, (
      SELECT min(a.moment) FROM timed a
      WHERE a.order_id = o.order_id AND a.status = 'Acknowledged' AND a.moment >= o.moment
    )) / 60 AS wait
  FROM timed o
  WHERE status = 'Pending'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY moment, transport_priority) = 1
)
SELECT transport_priority, hour_opened, count(*) AS requests, count(wait) AS acknowledged,
  avg(wait) AS mean_wait, quantile_cont(wait, 0.5) AS median_wait,
  quantile_cont(wait, 0.9) AS p90_wait
FROM waits
GROUP BY ALL
