-- uses: pair_stats
WITH nodes AS (
  SELECT dept, row_number() OVER (ORDER BY dept) AS node
  FROM (SELECT DISTINCT unnest([from_dept, to_dept]) AS dept FROM pair_stats WHERE supported)
)
SELECT from_dept, to_dept, f.node AS from_node, t.node AS to_node, avg_time AS weight
FROM pair_stats
JOIN nodes f ON f.dept = from_dept
JOIN nodes t ON t.dept = to_dept
WHERE supported
