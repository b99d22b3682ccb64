SELECT DISTINCT * FROM raw_telemetry WHERE event_time IS NOT NULL
