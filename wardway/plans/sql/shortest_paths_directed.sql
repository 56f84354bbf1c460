-- uses: pair_stats
WITH RECURSIVE nodes AS (
  SELECT DISTINCT unnest([from_dept, to_dept]) AS dept FROM pair_stats WHERE supported
), best(a, b, minutes) USING KEY (a, b) AS (
  SELECT dept, dept, 0::DOUBLE FROM nodes
  UNION ALL (
    SELECT p.a, s.to_dept, min(p.minutes + s.avg_time)
    FROM best p
    JOIN pair_stats s ON s.from_dept = p.b AND s.supported
    LEFT JOIN recurring.best k ON k.a = p.a AND k.b = s.to_dept
    WHERE p.minutes + s.avg_time < coalesce(k.minutes, 'inf')
    GROUP BY p.a, s.to_dept
  )
)
SELECT f.dept AS from_dept, t.dept AS to_dept, coalesce(minutes, 'inf') AS minutes
FROM nodes f
CROSS JOIN nodes t
LEFT JOIN best ON a = f.dept AND b = t.dept
