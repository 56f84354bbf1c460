-- uses: trips_by_name
WITH RECURSIVE means AS (
  SELECT from_dept, to_dept, avg(duration) AS avg_time
  FROM trips_by_name GROUP BY ALL HAVING count(*) >= 5
), steps AS (
  SELECT from_dept AS a, to_dept AS b, avg_time FROM means
  UNION ALL SELECT to_dept, from_dept, avg_time FROM means
), nodes AS (
  SELECT DISTINCT a AS dept FROM steps
), best(a, b, minutes) USING KEY (a, b) AS (
  SELECT dept, dept, 0::DOUBLE FROM nodes
  UNION ALL (
    SELECT p.a, s.b, min(p.minutes + s.avg_time)
    FROM best p
    JOIN steps s ON s.a = p.b
    LEFT JOIN recurring.best k ON k.a = p.a AND k.b = s.b
    WHERE p.minutes + s.avg_time < coalesce(k.minutes, 'inf')
    GROUP BY p.a, s.b
  )
)
SELECT f.dept AS from_dept, t.dept AS to_dept, avg_time, minutes
FROM nodes f
CROSS JOIN nodes t
LEFT JOIN best ON a = f.dept AND b = t.dept
LEFT JOIN means m ON m.from_dept = f.dept AND m.to_dept = t.dept
