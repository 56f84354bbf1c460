-- uses: trips_by_id, trips_by_name
WITH counted AS (
  SELECT 'by_id' AS profile, count(*) AS n FROM trips_by_id GROUP BY from_dept, to_dept
  UNION ALL SELECT 'by_name', count(*) FROM trips_by_name GROUP BY from_dept, to_dept
)
SELECT profile, coalesce(sum(n), 0)::BIGINT AS trips, count(n) AS pairs,
  count(*) FILTER (n >= 5) AS supported_pairs, sum(if(n >= 5, n, 0))::BIGINT AS supported_trips,
  sum(if(n >= 5, n, 0)) / sum(n) AS coverage
FROM (VALUES ('by_id'), ('by_name')) profiles(profile)
LEFT JOIN counted USING (profile)
GROUP BY profile
