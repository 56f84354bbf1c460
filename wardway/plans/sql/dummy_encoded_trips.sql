-- uses: model_frame, category_levels
WITH levels AS (
  SELECT order_id, is_train, unnest(['transport_mode', 'request_source']) AS predictor,
    unnest([transport_mode, request_source]) AS level
  FROM model_frame
), dummies AS (
  SELECT DISTINCT predictor, pooled_level, dummy_column FROM category_levels WHERE level_no > 1
)
SELECT order_id, is_train, d.dummy_column,
  if(level IS NULL, NULL, coalesce(c.pooled_level, 'other') = d.pooled_level)::DOUBLE AS value
FROM levels
LEFT JOIN category_levels c USING (predictor, level)
JOIN dummies d USING (predictor)
