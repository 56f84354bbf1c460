-- uses: trips_by_id, pair_estimates
SELECT order_id, md5('22:' || order_id)[1] <= 'b' AS is_train, duration, transport_type,
  transport_mode, request_source, additional_requirements_flag,
  if(isfinite(estimate), estimate, NULL) AS avg_ip_to_complete
FROM trips_by_id LEFT JOIN pair_estimates USING (from_dept, to_dept)
