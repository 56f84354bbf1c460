-- uses: pair_estimates, named_pair_paths
WITH errors AS (
  SELECT 'by_id' AS profile, abs(shortest_path_dept - avg_time) / avg_time AS error
  FROM pair_estimates
  UNION ALL SELECT 'by_name', abs(minutes - avg_time) / avg_time FROM named_pair_paths
)
SELECT profile, count(error) AS supported_pairs,
  count(*) FILTER (error > 1e-9 AND error < 1) AS scored_pairs,
  avg(error) FILTER (error > 1e-9 AND error < 1) AS mape
FROM (VALUES ('by_id'), ('by_name')) profiles(profile)
LEFT JOIN errors USING (profile)
GROUP BY profile
