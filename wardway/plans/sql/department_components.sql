-- uses: pair_estimates, shortest_paths_directed
SELECT e.from_dept AS dept, min(e.to_dept) AS component, count(*) AS component_size,
  min(e.to_dept) FILTER (isfinite(there.minutes) AND isfinite(back.minutes)) AS strong_component
FROM pair_estimates e
JOIN shortest_paths_directed there ON there.from_dept = e.from_dept AND there.to_dept = e.to_dept
JOIN shortest_paths_directed back ON back.from_dept = e.to_dept AND back.to_dept = e.from_dept
WHERE isfinite(shortest_path_dept)
GROUP BY e.from_dept
