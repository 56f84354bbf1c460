-- uses: trips_by_id
WITH RECURSIVE edges AS (
  SELECT transport_from_location_id AS a, transport_to_location_id AS b, count(*) AS trips,
    avg(duration) AS weight
  FROM trips_by_id WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
), steps AS (
  SELECT a, b, weight FROM edges UNION ALL SELECT b, a, weight FROM edges
), hub AS (
  SELECT b AS hub_id FROM edges GROUP BY b ORDER BY sum(trips) DESC, b LIMIT 1
), best(node, minutes) USING KEY (node) AS (
  SELECT hub_id, 0::DOUBLE FROM hub
  UNION ALL (
    SELECT s.b, min(p.minutes + s.weight)
    FROM best p
    JOIN steps s ON s.a = p.node
    LEFT JOIN recurring.best k ON k.node = s.b
    WHERE p.minutes + s.weight < coalesce(k.minutes, 'inf')
    GROUP BY s.b
  )
)
SELECT DISTINCT a AS location_id, (SELECT hub_id FROM hub) AS hub_id,
  coalesce(minutes, 'inf') AS minutes
FROM steps LEFT JOIN best ON node = a
