SELECT DISTINCT loc_descr AS loc,
  regexp_replace(upper(if(dept_descr = 'NO DEPARTMENT', loc_descr, dept_descr)),
    '[[:space:]]*SITE.?[[:space:]]*', '', 'gs') AS dept
FROM location_hierarchy
