SELECT region_name, date_trunc('hour', event_instant_local_dttm) AS hour_start,
  count(DISTINCT transport_request_id) FILTER (assignment_status = 'Pending') AS pending_requests,
  count(DISTINCT transport_request_id) FILTER (assignment_status = 'Completed')
    AS completed_requests,
  count(DISTINCT transporter_id) AS transporters
FROM transport_events
WHERE region_name IS NOT NULL AND event_instant_local_dttm IS NOT NULL
GROUP BY ALL
