-- uses: trips_by_name
SELECT order_id, from_dept, to_dept, duration,
  list_sum([
    leg // CASE WHEN abs(leg) < 60 THEN 1 WHEN abs(leg) < 3600 THEN 60
      WHEN abs(leg) < 86400 THEN 3600 ELSE 86400 END
    FOR leg IN [date_sub('second', acknowledged_at, in_progress_at),
      date_sub('second', in_progress_at, completed_at)]])::BIGINT AS legacy_duration
FROM trips_by_name
WHERE legacy_duration != duration
