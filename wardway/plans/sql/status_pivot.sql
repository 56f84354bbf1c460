-- uses: event_extract
WITH kept AS (
  SELECT * FROM event_extract e
  WHERE assignment_status IN ('Future', 'Pending', 'Postponed', 'Assigned', 'Acknowledged',
    'Delayed', 'In Progress', 'Completed')
  QUALIFY row_number() OVER (PARTITION BY transport_request_id, assignment_status
    ORDER BY event_instant_local_dttm DESC NULLS LAST, e) = 1
), wide AS (
  SELECT * EXCLUDE (status, moment),
    max(moment) FILTER (status = 'Future') AS future_at,
    max(moment) FILTER (status = 'Pending') AS pending_at,
    max(moment) FILTER (status = 'Postponed') AS postponed_at,
    max(moment) FILTER (status = 'Assigned') AS assigned_at,
    max(moment) FILTER (status = 'Acknowledged') AS acknowledged_at,
    max(moment) FILTER (status = 'Delayed') AS delayed_at,
    max(moment) FILTER (status = 'In Progress') AS in_progress_at,
    max(moment) FILTER (status = 'Completed') AS completed_at
  FROM (SELECT * RENAME (assignment_status AS status, event_instant_local_dttm AS moment) FROM kept)
  GROUP BY ALL
)
SELECT transport_request_id AS order_id, transporter_id, transport_from_location_id,
  transport_to_location_id, transport_mode, current_status, COLUMNS('_at$')
FROM wide
