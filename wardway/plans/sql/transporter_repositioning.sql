-- uses: trips_with_end_department, pair_estimates
WITH linked AS (
  SELECT order_id, transporter_id, end_dept, lead(order_id) OVER day_order AS next_order_id,
    lead(from_dept) OVER day_order AS next_from_dept,
    date_sub('second', completed_at, lead(acknowledged_at) OVER day_order) AS gap_seconds
  FROM trips_with_end_department
  WHERE transporter_id IS NOT NULL
  WINDOW day_order AS (
    PARTITION BY transporter_id, acknowledged_at::DATE ORDER BY acknowledged_at, order_id)
)
SELECT linked.*, estimate
FROM linked
LEFT JOIN pair_estimates ON from_dept = end_dept AND to_dept = next_from_dept
WHERE next_order_id IS NOT NULL
