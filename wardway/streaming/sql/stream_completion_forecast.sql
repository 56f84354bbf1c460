-- uses: department_by_id, pair_estimates
SELECT DISTINCT transport_request_id AS order_id, event_instant_local_dttm AS acknowledged_at,
  f.dept AS from_dept, t.dept AS to_dept, estimate,
  event_instant_local_dttm + to_seconds(round(estimate * 60)) AS expected_at
FROM transport_events
LEFT JOIN department_by_id f ON f.loc IS NOT DISTINCT FROM transport_from_location_id
LEFT JOIN department_by_id t ON t.loc IS NOT DISTINCT FROM transport_to_location_id
LEFT JOIN pair_estimates p ON p.from_dept = f.dept AND p.to_dept = t.dept AND isfinite(estimate)
WHERE region_name = 'Main Region' AND assignment_status = 'Acknowledged'
  AND event_instant_local_dttm IS NOT NULL
