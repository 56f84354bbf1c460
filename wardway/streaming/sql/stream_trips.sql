-- uses: trips_by_id
SELECT order_id, transporter_id, from_dept, to_dept, acknowledged_at, completed_at, duration
FROM trips_by_id
