SELECT * FROM (
  SELECT 'location_depts', location_id::VARCHAR, count(*), count(DISTINCT t)
  FROM location_depts t GROUP BY location_id
  UNION ALL SELECT 'dept_units', dept::VARCHAR, count(*), count(DISTINCT t)
  FROM dept_units t GROUP BY dept
  UNION ALL SELECT 'location_hierarchy', loc_descr, count(*), count(DISTINCT t)
  FROM location_hierarchy t GROUP BY loc_descr
  UNION ALL SELECT 'unit_rules', origin, count(*), count(DISTINCT t)
  FROM unit_rules t GROUP BY origin
) counted(table_name, key_text, key_rows, variants)
WHERE key_rows > 1
