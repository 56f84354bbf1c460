SELECT DISTINCT * EXCLUDE (loaded_at) FROM transport_events
