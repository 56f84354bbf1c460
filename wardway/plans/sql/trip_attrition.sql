-- uses: event_extract, request_versions
WITH requests AS (
  SELECT transport_request_id AS order_id, bool_or(current_status = 'Completed') AS completed
  FROM event_extract GROUP BY ALL
), assessed AS (
  SELECT order_id,
    CASE
      WHEN least(count(assigned_at), count(acknowledged_at), count(in_progress_at),
        count(completed_at)) = 0 THEN 'missing_status'
      WHEN count(assigned_at) FILTER (ack_to_ip + ip_to_completed IS NOT NULL) = 0 THEN 'split'
      WHEN max(holds) FILTER (completed_at IS NOT NULL) = 3 THEN 'held'
      WHEN max(ack_to_ip + ip_to_completed) <= 0 THEN 'not_positive'
      ELSE 'trip'
    END AS verdict
  FROM request_versions GROUP BY order_id
)
SELECT coalesce(verdict, if(completed, 'unmapped', 'not_completed')) AS outcome,
  count(*) AS requests, count(*) / sum(count(*)) OVER () AS share
FROM requests LEFT JOIN assessed USING (order_id)
GROUP BY 1
