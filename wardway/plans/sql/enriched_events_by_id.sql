-- uses: event_extract, location_map_by_id, destination_rules
WITH placed AS (
  SELECT DISTINCT
    e.* RENAME (transport_request_id AS order_id, event_instant_local_dttm AS datetime),
    f.dept AS from_dept, f.loc_desc AS from_loc_desc, f.dept_desc AS from_dept_desc,
    f.unit AS from_unit,
    t.dept AS to_dept, t.loc_desc AS to_loc_desc, t.dept_desc AS to_dept_desc, t.unit AS to_unit
  FROM event_extract e
  LEFT JOIN location_map_by_id f ON f.loc IS NOT DISTINCT FROM e.transport_from_location_id
  LEFT JOIN location_map_by_id t ON t.loc IS NOT DISTINCT FROM e.transport_to_location_id
)
SELECT p.*, r.final_dest,
  coalesce(current_status = 'Completed' AND assignment_status != 'Pending'
    AND from_dept IS NOT NULL AND to_dept IS NOT NULL
    AND p.from_unit IS NOT NULL AND p.to_unit IS NOT NULL, false) AS eligible
FROM placed p
LEFT JOIN destination_rules r
  ON r.from_unit IS NOT DISTINCT FROM p.from_unit AND r.to_unit IS NOT DISTINCT FROM p.to_unit
