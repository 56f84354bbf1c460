-- uses: trips_by_name
WITH flagged AS (
  SELECT order_id, transporter_id, acknowledged_at, completed_at,
    lead(acknowledged_at) OVER (PARTITION BY transporter_id ORDER BY acknowledged_at, order_id)
      AS next_acknowledged_at,
    (completed_at > next_acknowledged_at)::INT AS preassign_flag
  FROM trips_by_name
)
SELECT * FROM flagged
QUALIFY max(preassign_flag) OVER (PARTITION BY transporter_id ORDER BY acknowledged_at, order_id
  ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING) = 1
