-- uses: event_extract, department_by_id
SELECT id AS location_id,
  CASE
    WHEN id IN (SELECT location_id FROM location_depts WHERE department_id IS NOT NULL)
      THEN 'no_unit'
    WHEN id IN (SELECT location_id FROM location_depts) THEN 'no_department'
    ELSE 'unknown_location'
  END AS reason,
  count(DISTINCT transport_request_id) FILTER (transport_from_location_id = id) AS requests_from,
  count(DISTINCT transport_request_id) FILTER (transport_to_location_id = id) AS requests_to
FROM (
  SELECT *, unnest([transport_from_location_id, transport_to_location_id]) AS id FROM event_extract
)
ANTI JOIN department_by_id ON loc = id
WHERE id IS NOT NULL
GROUP BY id
