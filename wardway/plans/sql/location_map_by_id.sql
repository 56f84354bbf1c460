SELECT location_id AS loc, location_description AS loc_desc, department_id AS dept,
  department_description AS dept_desc, unit
FROM location_depts l
LEFT JOIN dept_units u ON u.dept IS NOT DISTINCT FROM l.department_id
