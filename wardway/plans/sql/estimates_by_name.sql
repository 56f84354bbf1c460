-- uses: named_pair_paths
SELECT from_dept, to_dept,
  coalesce(if(abs(tenths % 1 - 0.5) <= 1e-8, 2 * round(tenths / 2), round(tenths)) / 10, 'inf')
    AS transit_time_pred
FROM (
  SELECT *, 10 * coalesce(avg_time, if(from_dept = to_dept, 8, minutes)) AS tenths
  FROM named_pair_paths
)
