SELECT * EXCLUDE (transport_delay_reason, pat_id, pat_mrn_id, transport_date, loaded_at)
FROM transport_events
WHERE region_name = 'Main Region'
  AND transport_date >= '2017-07-01' AND transport_date < '2018-07-01'
