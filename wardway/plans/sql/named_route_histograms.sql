-- uses: trips_by_name
WITH titled AS (
  SELECT name, coalesce(array_to_string([
    if(i > 1 AND regexp_matches(name[i - 1], '[\p{L}\p{Nd}''’]'), lower(name[i]), upper(name[i]))
    FOR i IN range(1, length(name) + 1)], ''), '') AS title
  FROM (SELECT from_dept AS name FROM trips_by_name UNION SELECT to_dept FROM trips_by_name)
)
SELECT from_dept, to_dept, duration, count(*) AS trips, f.title || ' to ' || t.title AS title
FROM trips_by_name
JOIN titled f ON f.name = from_dept
JOIN titled t ON t.name = to_dept
GROUP BY ALL
