-- uses: estimates_by_id
SELECT coalesce(COLUMNS(*)::VARCHAR, 'NA')
FROM (
  SELECT * REPLACE (
    if(isinf(avg_ip_to_complete), 'Inf',
      regexp_replace(printf('%.1f', avg_ip_to_complete), '\.0$', '')) AS avg_ip_to_complete)
  FROM estimates_by_id
)
