-- uses: trips_by_id, pair_stats
SELECT from_dept, to_dept, (round(duration * 60)::BIGINT + 29) // 60 AS bin_center,
  count(*) AS trips, avg_time AS route_mean
FROM trips_by_id JOIN pair_stats USING (from_dept, to_dept)
GROUP BY ALL
