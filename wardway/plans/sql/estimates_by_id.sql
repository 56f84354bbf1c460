-- uses: pair_estimates, destination_rules
SELECT from_dept, to_dept, estimate AS avg_ip_to_complete, f.dept_name AS from_dept_name,
  f.unit AS from_unit, t.dept_name AS to_dept_name, t.unit AS to_unit, final_dest,
  CASE final_dest WHEN 'from_dept' THEN from_dept WHEN 'to_dept' THEN to_dept
    WHEN 'fixed_dept' THEN 1000000000002 END AS end_dept
FROM pair_estimates
LEFT JOIN dept_units f ON f.dept = from_dept
LEFT JOIN dept_units t ON t.dept = to_dept
LEFT JOIN destination_rules r
  ON r.from_unit IS NOT DISTINCT FROM f.unit AND r.to_unit IS NOT DISTINCT FROM t.unit
