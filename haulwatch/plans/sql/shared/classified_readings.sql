SELECT r.*, coalesce(s.severity, 'NORMAL') AS severity
FROM raw_telemetry r LEFT JOIN {{severities}} s ON s.event_type = r.event_type
