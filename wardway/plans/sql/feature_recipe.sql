-- uses: model_frame, training_levels, near_zero_variance
WITH kept AS (
  SELECT predictor AS name FROM near_zero_variance WHERE NOT dropped
  UNION ALL SELECT predictor || '=' || level
  FROM training_levels JOIN near_zero_variance USING (predictor)
  WHERE share >= 0.1 AND NOT dropped
)
SELECT order_id, is_train, duration,
  if('avg_ip_to_complete' IN (FROM kept), coalesce(avg_ip_to_complete,
    avg(avg_ip_to_complete) FILTER (is_train) OVER ()), 0) AS avg_ip_to_complete,
  if('transport_mode=Stretcher' IN (FROM kept), transport_mode = 'Stretcher', false)::DOUBLE
    AS transport_mode_stretcher,
  if('transport_mode=Wheelchair' IN (FROM kept), transport_mode = 'Wheelchair', false)::DOUBLE
    AS transport_mode_wheelchair,
  if('request_source=Discharge' IN (FROM kept), request_source = 'Discharge', false)::DOUBLE
    AS request_source_discharge,
  if('additional_requirements_flag' IN (FROM kept), additional_requirements_flag, 0)::DOUBLE
    AS additional_requirements_flag
FROM model_frame
