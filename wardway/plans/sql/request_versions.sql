-- uses: event_extract, department_by_id
-- One row per completed request and version of its details, with the statuses that version holds.
WITH kept AS (
  SELECT e.* RENAME (assignment_status AS status, event_instant_local_dttm AS moment),
    f.dept AS from_dept, t.dept AS to_dept
  FROM event_extract e
  JOIN department_by_id f ON f.loc IS NOT DISTINCT FROM e.transport_from_location_id
  JOIN department_by_id t ON t.loc IS NOT DISTINCT FROM e.transport_to_location_id
  WHERE current_status = 'Completed'
  QUALIFY row_number() OVER (PARTITION BY transport_request_id, assignment_status
    ORDER BY event_instant_local_dttm DESC NULLS LAST, e) = 1
), wide AS (
  SELECT * EXCLUDE (status, moment),
    max(moment) FILTER (status = 'Assigned') AS assigned_at,
    max(moment) FILTER (status = 'Acknowledged') AS acknowledged_at,
    max(moment) FILTER (status = 'In Progress') AS in_progress_at,
    max(moment) FILTER (status = 'Completed') AS completed_at,
    count(moment) FILTER (status IN ('Postponed', 'Delayed', 'Future')) AS holds
  FROM kept
  GROUP BY ALL
)
SELECT * RENAME (transport_request_id AS order_id),
  date_sub('second', acknowledged_at, in_progress_at) / 60 AS ack_to_ip,
  date_sub('second', in_progress_at, completed_at) / 60 AS ip_to_completed
FROM wide
