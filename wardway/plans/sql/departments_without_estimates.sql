-- uses: pair_stats
SELECT dept, sum(if(from_dept = dept, trips, 0))::BIGINT AS trips_from,
  sum(if(to_dept = dept, trips, 0))::BIGINT AS trips_to, max(trips) AS best_pair_trips
FROM (SELECT *, unnest(list_distinct([from_dept, to_dept])) AS dept FROM pair_stats)
GROUP BY dept
HAVING NOT bool_or(supported)
