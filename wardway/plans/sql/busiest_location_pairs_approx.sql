SELECT transport_from_location_id, transport_to_location_id, count(*) AS event_rows,
  (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM transport_events
WHERE transport_from_location_id IS NOT NULL AND transport_to_location_id IS NOT NULL
GROUP BY 1, 2
QUALIFY event_rows * 1000 >= total_rows
