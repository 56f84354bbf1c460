SELECT origin AS from_unit, to_unit,
  CASE
    WHEN code IN ('A', 'C', 'E') THEN 'from_dept'
    WHEN code IN ('B', 'F', 'G', 'H') THEN 'to_dept'
    WHEN code = 'D' THEN 'fixed_dept'
  END AS final_dest
FROM unit_rules UNPIVOT INCLUDE NULLS (code FOR to_unit IN (COLUMNS(* EXCLUDE (origin))))
