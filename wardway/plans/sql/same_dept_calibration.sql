-- uses: trips_by_id, pair_stats
SELECT from_dept AS dept, trips, avg_time,
  (SELECT avg(duration) FROM trips_by_id t WHERE t.from_dept = t.to_dept) AS overall_avg_time
FROM pair_stats
WHERE from_dept = to_dept
