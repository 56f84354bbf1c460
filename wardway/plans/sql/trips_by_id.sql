-- uses: request_versions
SELECT order_id, transporter_id, transport_from_location_id, transport_to_location_id, from_dept,
  to_dept, assigned_at, acknowledged_at, in_progress_at, completed_at, ack_to_ip, ip_to_completed,
  ack_to_ip + ip_to_completed AS duration, transport_type,
  coalesce(transport_mode, 'Missing') AS transport_mode, request_source, transport_from_type,
  transport_to_type, additional_requirements,
  (additional_requirements IS NOT NULL)::INT AS additional_requirements_flag,
  hour(assigned_at)::INT AS hour_assigned, dayofweek(assigned_at)::INT + 1 AS day_assigned
FROM request_versions
WHERE assigned_at IS NOT NULL AND holds < 3 AND ack_to_ip + ip_to_completed > 0
