-- uses: event_extract
WITH kept AS (
  SELECT transport_request_id AS order_id, assignment_status AS status,
    event_instant_local_dttm AS moment, transporter_id AS worker
  FROM event_extract
  WHERE current_status = 'Completed' AND moment IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, status ORDER BY moment DESC, worker) = 1
)
SELECT order_id, a.worker AS acknowledged_by, s.worker AS started_by, c.worker AS completed_by,
  date_sub('second', a.moment, c.moment) / 60 AS duration
FROM kept a JOIN kept s USING (order_id) JOIN kept c USING (order_id)
WHERE a.status = 'Acknowledged' AND s.status = 'In Progress' AND c.status = 'Completed'
  AND (a.worker IS DISTINCT FROM s.worker OR s.worker IS DISTINCT FROM c.worker)
