-- uses: model_frame
SELECT predictor, level, count(*) AS trips,
  count(*) / sum(count(*)) OVER (PARTITION BY predictor) AS share
FROM (
  SELECT COLUMNS(* EXCLUDE (order_id, is_train, duration))::VARCHAR FROM model_frame WHERE is_train
) UNPIVOT (level FOR predictor IN (COLUMNS(*)))
GROUP BY predictor, level
