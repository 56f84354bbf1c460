-- uses: event_extract
SELECT * FROM event_extract e
QUALIFY row_number() OVER (PARTITION BY transport_request_id, assignment_status
  ORDER BY event_instant_local_dttm DESC NULLS LAST, e) = 1
