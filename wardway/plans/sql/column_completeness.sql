SELECT column_name, total_rows, filled_rows, filled_rows / nullif(total_rows, 0) AS filled_share
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM transport_events)
UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE (total_rows))))
