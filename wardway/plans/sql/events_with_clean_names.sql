SELECT transport_request_id AS order_id, pat_id, pat_mrn_id, transport_type,
  regexp_replace(upper(transport_from_location), '[[:space:]]*SITE.?[[:space:]]*', '', 'gs')
    AS transport_from_location,
  regexp_replace(upper(transport_to_location), '[[:space:]]*SITE.?[[:space:]]*', '', 'gs')
    AS transport_to_location,
  round_trip_yn, transport_mode, cancel_event_dttm, transport_priority, transport_from_type,
  transport_to_type, current_status, additional_requirements, assignment_status,
  event_instant_local_dttm AS datetime, transporter_id, transport_delay_reason,
  coalesce(current_status = 'Completed' AND transport_type = 'Patient'
    AND assignment_status IN ('Acknowledged', 'In Progress', 'Completed')
    AND cancel_event_dttm IS NULL AND transport_delay_reason IS NULL AND round_trip_yn IS NULL,
    false) AS eligible
FROM transport_events
WHERE region_name = 'Main Region'
  AND transport_date >= '2017-07-01' AND transport_date < '2018-03-01'
