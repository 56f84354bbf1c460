-- uses: pair_stats
WITH RECURSIVE steps AS (
  SELECT from_dept AS a, to_dept AS b, avg_time FROM pair_stats WHERE supported
  UNION ALL SELECT to_dept, from_dept, avg_time FROM pair_stats WHERE supported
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
), chosen AS (
  SELECT f.dept AS from_dept, t.dept AS to_dept, coalesce(trips, 0) AS trips,
    if(supported, p.avg_time, NULL) AS avg_time, coalesce(minutes, 'inf') AS shortest_path_dept,
    CASE WHEN supported THEN 'history' WHEN f.dept = t.dept THEN 'same_dept'
      WHEN minutes IS NOT NULL THEN 'path' ELSE 'unreachable' END AS method,
    10 * CASE WHEN supported THEN p.avg_time WHEN f.dept = t.dept THEN 22.5 ELSE minutes END
      AS tenths
  FROM nodes f
  CROSS JOIN nodes t
  LEFT JOIN best ON a = f.dept AND b = t.dept
  LEFT JOIN pair_stats p ON p.from_dept = f.dept AND p.to_dept = t.dept
)
SELECT * EXCLUDE (tenths),
  coalesce(if(abs(tenths % 1 - 0.5) <= 1e-8, 2 * round(tenths / 2), round(tenths)) / 10, 'inf')
    AS estimate
FROM chosen
