-- uses: location_map_by_id
SELECT loc, min(dept) AS dept
FROM location_map_by_id
WHERE dept IS NOT NULL AND unit IS NOT NULL
GROUP BY loc
