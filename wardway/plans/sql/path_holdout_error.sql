-- uses: pair_stats
WITH RECURSIVE known AS (
  SELECT * FROM pair_stats WHERE supported AND from_dept != to_dept
), steps AS (
  SELECT from_dept AS a, to_dept AS b, avg_time FROM known
  UNION ALL SELECT to_dept, from_dept, avg_time FROM known
), best(from_dept, to_dept, node, minutes) USING KEY (from_dept, to_dept, node) AS (
  SELECT from_dept, to_dept, from_dept, 0::DOUBLE FROM known
  UNION ALL (
    SELECT p.from_dept, p.to_dept, s.b, min(p.minutes + s.avg_time)
    FROM best p
    JOIN steps s ON s.a = p.node
    LEFT JOIN recurring.best k
      ON k.from_dept = p.from_dept AND k.to_dept = p.to_dept AND k.node = s.b
    WHERE NOT (s.a = p.from_dept AND s.b = p.to_dept)
      AND p.minutes + s.avg_time < coalesce(k.minutes, 'inf')
    GROUP BY p.from_dept, p.to_dept, s.b
  )
)
SELECT from_dept, to_dept, avg_time, coalesce(minutes, 'inf') AS detour_minutes,
  minutes / avg_time AS ratio
FROM known
LEFT JOIN (SELECT * FROM best WHERE node = to_dept) USING (from_dept, to_dept)
