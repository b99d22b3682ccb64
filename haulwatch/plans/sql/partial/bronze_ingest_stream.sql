SELECT r.* RENAME (event_type AS alert_type), coalesce(s.severity, 'NORMAL') AS severity
FROM {{decoded_messages}} r LEFT JOIN {{severities}} s ON s.event_type = r.event_type
