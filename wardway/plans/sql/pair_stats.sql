-- uses: trips_by_id
SELECT from_dept, to_dept, count(*) AS trips, avg(duration) AS avg_time,
  count(*) >= 5 AS supported,
  row_number() OVER (ORDER BY count(*) DESC, from_dept, to_dept) AS busy_rank
FROM trips_by_id
GROUP BY from_dept, to_dept
