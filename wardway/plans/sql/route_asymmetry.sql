-- uses: pair_stats
SELECT a.from_dept AS dept_a, a.to_dept AS dept_b, a.trips AS trips_ab, a.avg_time AS avg_ab,
  b.trips AS trips_ba, b.avg_time AS avg_ba,
  greatest(a.avg_time, b.avg_time) / least(a.avg_time, b.avg_time) AS ratio
FROM pair_stats a
JOIN pair_stats b ON b.from_dept = a.to_dept AND b.to_dept = a.from_dept
WHERE a.from_dept < a.to_dept AND a.supported AND b.supported
