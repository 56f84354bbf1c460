-- uses: department_by_id
WITH timed AS (
  SELECT transport_request_id AS order_id, assignment_status AS status,
    event_instant_local_dttm AS moment, transport_delay_reason, transport_from_location_id AS origin
  FROM transport_events
  WHERE region_name = 'Main Region' AND moment IS NOT NULL
    AND transport_date >= '2017-07-01' AND transport_date < '2018-07-01'
), delays AS (
  SELECT origin, transport_delay_reason,
    date_sub('second', moment, (
      SELECT min(r.moment) FROM timed r
      WHERE r.order_id = d.order_id AND r.status IN ('In Progress', 'Completed')
        AND r.moment >= d.moment
    )) / 60 AS minutes
  FROM timed d
  WHERE status = 'Delayed'
  QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY moment, transport_delay_reason, origin)
)
SELECT dept AS from_dept, transport_delay_reason, count(*) AS requests, count(minutes) AS resumed,
  sum(minutes) AS total_minutes, avg(minutes) AS mean_minutes
FROM delays LEFT JOIN department_by_id ON origin IS NOT DISTINCT FROM loc
GROUP BY ALL
