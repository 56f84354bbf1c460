-- uses: pair_estimates
WITH options AS (
  SELECT from_dept, to_dept, unit, shortest_path_dept,
    min(shortest_path_dept) OVER (PARTITION BY from_dept, unit) AS minutes
  FROM pair_estimates JOIN dept_units ON dept = to_dept
  WHERE unit IS NOT NULL AND isfinite(shortest_path_dept)
)
SELECT from_dept AS dept, unit, min(to_dept) AS nearest_dept, minutes
FROM options
WHERE shortest_path_dept <= minutes + 1e-9
GROUP BY ALL
