WITH marks AS (
  SELECT DISTINCT transport_request_id AS order_id, assignment_status AS status,
    event_instant_local_dttm AS moment
  FROM transport_events WHERE moment IS NOT NULL
)
SELECT a.order_id, a.moment AS acknowledged_at, min(c.moment) AS completed_at
FROM marks a
LEFT JOIN marks c ON c.order_id = a.order_id AND c.status = 'Completed' AND c.moment >= a.moment
WHERE a.status = 'Acknowledged'
GROUP BY a.order_id, a.moment
HAVING coalesce(min(c.moment), (SELECT max(moment) FROM marks)) > a.moment + INTERVAL 60 MINUTE
