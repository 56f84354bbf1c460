-- uses: training_levels
SELECT *, if(level_no > 1, predictor || '_' || pooled_level, NULL) AS dummy_column
FROM (
  SELECT *, if(share < 0.1, 'other', level) AS pooled_level,
    (dense_rank() OVER (PARTITION BY predictor ORDER BY
      CASE pooled_level WHEN if(predictor = 'transport_mode', 'Missing', 'Scheduling') THEN 1
        WHEN 'other' THEN 3 ELSE 2 END,
      pooled_level))::INT AS level_no
  FROM training_levels
  WHERE predictor IN ('transport_mode', 'request_source')
)
