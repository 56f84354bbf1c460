-- uses: trips_by_id
SELECT from_dept, day_assigned, hour_assigned, count(*) AS trips, sum(duration) AS total_minutes,
  avg(ack_to_ip) AS mean_ack_to_ip, avg(ip_to_completed) AS mean_ip_to_completed
FROM trips_by_id
GROUP BY ALL
