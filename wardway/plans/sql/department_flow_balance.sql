-- uses: trips_with_end_department
SELECT dept, hour_assigned, count(*) FILTER (pickup) AS pickups,
  count(*) FILTER (NOT pickup) AS releases, releases - pickups AS surplus
FROM (
  SELECT unnest([from_dept, end_dept]) AS dept, unnest([true, false]) AS pickup, hour_assigned
  FROM trips_with_end_department
)
GROUP BY dept, hour_assigned
