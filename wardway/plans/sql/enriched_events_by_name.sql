-- uses: events_with_clean_names, location_map_by_name
SELECT DISTINCT e.* EXCLUDE (eligible), f.dept AS from_dept, t.dept AS to_dept,
  (additional_requirements IS NOT NULL)::INT AS addl_requirements_flag, eligible
FROM events_with_clean_names e
LEFT JOIN location_map_by_name f ON f.loc IS NOT DISTINCT FROM e.transport_from_location
LEFT JOIN location_map_by_name t ON t.loc IS NOT DISTINCT FROM e.transport_to_location
