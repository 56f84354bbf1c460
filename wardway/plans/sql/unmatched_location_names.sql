-- uses: events_with_clean_names, location_map_by_name
SELECT name AS location_name, count(DISTINCT order_id) AS requests, min(r.dept) AS repaired_dept
FROM (
  SELECT order_id, unnest([transport_from_location, transport_to_location]) AS name
  FROM events_with_clean_names
)
ANTI JOIN location_map_by_name m ON m.loc = name AND m.dept IS NOT NULL
LEFT JOIN location_map_by_name r
  ON regexp_replace(upper(r.loc), '[[:space:]]*SITE.?[[:space:]]*', '', 'gs') = name
WHERE name IS NOT NULL
GROUP BY name
