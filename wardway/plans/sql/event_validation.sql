WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY e) AS copy_no
  FROM (SELECT * EXCLUDE (loaded_at) FROM transport_events) e
)
SELECT
  CASE
    WHEN copy_no > 1 THEN 'repeat'
    WHEN coalesce(assignment_status, '') NOT IN ('Future', 'Pending', 'Postponed', 'Assigned',
      'Acknowledged', 'Delayed', 'In Progress', 'Completed') THEN 'bad_status'
    WHEN event_instant_local_dttm IS NULL OR transport_date IS NULL THEN 'no_time'
    WHEN region_name IS NULL THEN 'no_region'
    WHEN transport_from_location_id IN (SELECT location_id FROM location_depts)
      AND transport_to_location_id IN (SELECT location_id FROM location_depts) THEN 'accepted'
    ELSE 'unknown_location'
  END AS outcome,
  count(*) AS event_rows,
  count(DISTINCT transport_request_id) AS requests
FROM numbered
GROUP BY 1
