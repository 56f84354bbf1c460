WITH gaps AS (
  SELECT transporter_id, transport_request_id, event_instant_local_dttm AS moment,
    moment > lag(moment) OVER (PARTITION BY transporter_id ORDER BY moment) + INTERVAL 120 MINUTE
      AS opens_shift
  FROM transport_events
  WHERE transporter_id IS NOT NULL AND moment IS NOT NULL
    AND assignment_status IN ('Acknowledged', 'In Progress', 'Completed')
), numbered AS (
  SELECT *,
    count(*) FILTER (opens_shift) OVER (PARTITION BY transporter_id ORDER BY moment) AS shift
  FROM gaps
)
SELECT transporter_id, min(moment) AS shift_start, max(moment) AS shift_end,
  count(DISTINCT transport_request_id) AS requests
FROM numbered
GROUP BY transporter_id, shift
