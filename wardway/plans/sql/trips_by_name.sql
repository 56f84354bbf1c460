-- uses: events_with_clean_names, location_map_by_name
WITH kept AS (
  SELECT * FROM events_with_clean_names
  WHERE eligible
  QUALIFY row_number() OVER (PARTITION BY order_id, assignment_status
    ORDER BY datetime DESC, transport_from_location, transport_to_location, transporter_id) = 1
), wide AS (
  SELECT order_id, transporter_id, transport_from_location AS from_location,
    transport_to_location AS to_location,
    max(datetime) FILTER (assignment_status = 'Acknowledged') AS acknowledged_at,
    max(datetime) FILTER (assignment_status = 'In Progress') AS in_progress_at,
    max(datetime) FILTER (assignment_status = 'Completed') AS completed_at
  FROM kept
  GROUP BY ALL
), departments AS (
  SELECT loc, min(dept) AS dept FROM location_map_by_name WHERE dept IS NOT NULL GROUP BY loc
)
SELECT order_id, transporter_id, from_location, to_location, f.dept AS from_dept,
  t.dept AS to_dept, acknowledged_at, in_progress_at, completed_at,
  date_sub('minute', acknowledged_at, in_progress_at) AS ack_to_ip,
  date_sub('minute', in_progress_at, completed_at) AS ip_to_completed,
  ack_to_ip + ip_to_completed AS duration
FROM wide
JOIN departments f ON f.loc IS NOT DISTINCT FROM from_location
JOIN departments t ON t.loc IS NOT DISTINCT FROM to_location
WHERE duration > 0
