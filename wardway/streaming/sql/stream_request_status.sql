SELECT transport_request_id AS order_id, assignment_status AS last_status,
  event_instant_local_dttm AS last_event_at, transporter_id,
  min(event_instant_local_dttm) OVER (PARTITION BY order_id) AS first_event_at
FROM (
  SELECT *, list_position(['Future', 'Pending', 'Postponed', 'Assigned', 'Acknowledged', 'Delayed',
    'In Progress', 'Completed'], assignment_status) AS stage
  FROM transport_events
)
WHERE stage IS NOT NULL AND event_instant_local_dttm IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY order_id ORDER BY last_event_at DESC, stage DESC, transporter_id) = 1
