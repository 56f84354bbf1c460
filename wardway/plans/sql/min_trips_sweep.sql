-- uses: trips_by_id
WITH split AS (
  SELECT *, md5('22:' || order_id)[1] <= 'b' AS is_train FROM trips_by_id
), thresholds AS (
  SELECT range::INT AS min_trips FROM range(1, 21)
), means AS (
  SELECT min_trips, from_dept, to_dept, mean
  FROM (
    SELECT from_dept, to_dept, count(*) AS trips, avg(duration) AS mean
    FROM split WHERE is_train GROUP BY ALL
  ) JOIN thresholds ON trips >= min_trips
), sizes AS (
  SELECT min_trips, count(*) AS pairs, list_unique(flatten(list([from_dept, to_dept]))) AS nodes
  FROM means GROUP BY min_trips
), errors AS (
  SELECT min_trips, count(*) AS covered, avg(abs(duration - mean)) AS mae
  FROM split JOIN means USING (from_dept, to_dept) WHERE NOT is_train GROUP BY min_trips
)
SELECT min_trips, coalesce(pairs, 0) AS supported_pairs, coalesce(nodes, 0)::BIGINT AS nodes,
  coalesce(covered, 0) AS covered_trips,
  covered_trips / (SELECT nullif(count(*), 0) FROM split WHERE NOT is_train) AS coverage, mae
FROM thresholds LEFT JOIN sizes USING (min_trips) LEFT JOIN errors USING (min_trips)
