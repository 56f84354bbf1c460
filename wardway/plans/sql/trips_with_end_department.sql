-- uses: trips_by_id, destination_rules
SELECT *, coalesce((
  SELECT min(CASE final_dest WHEN 'from_dept' THEN from_dept WHEN 'to_dept' THEN to_dept
    WHEN 'fixed_dept' THEN 1000000000002 END)
  FROM destination_rules
  JOIN dept_units f ON f.unit = from_unit
  JOIN dept_units t ON t.unit = to_unit
  WHERE f.dept = from_dept AND t.dept = to_dept
), to_dept) AS end_dept
FROM trips_by_id
