-- uses: model_frame, training_levels
WITH profile AS (
  SELECT predictor, (SELECT count(*) FROM model_frame WHERE is_train) AS train_rows,
    coalesce(sum(trips), 0) AS filled, count(level) AS distinct_values,
    list(trips ORDER BY trips DESC) AS counts
  FROM unnest(['transport_type', 'transport_mode', 'request_source',
    'additional_requirements_flag', 'avg_ip_to_complete']) predictors(predictor)
  LEFT JOIN training_levels USING (predictor)
  GROUP BY predictor
)
SELECT predictor, filled / nullif(train_rows, 0) AS filled_share, distinct_values,
  counts[1] / counts[2] AS freq_ratio,
  distinct_values < 2 OR (freq_ratio > 19 AND distinct_values * 10 <= train_rows) AS dropped
FROM profile
