-- uses: request_versions
WITH trips AS (
  SELECT from_dept, to_dept, ack_to_ip + ip_to_completed AS duration,
    transport_type = 'Patient' AND round_trip_yn IS NULL AND holds = 0 AS undisturbed
  FROM request_versions
  WHERE assigned_at IS NOT NULL AND holds < 3 AND duration > 0
)
SELECT from_dept, to_dept, count(*) AS trips, avg(duration) AS avg_time,
  count(*) FILTER (undisturbed) AS undisturbed_trips,
  avg(duration) FILTER (undisturbed) AS undisturbed_avg_time
FROM trips
GROUP BY from_dept, to_dept
