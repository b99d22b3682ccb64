SELECT vehicle_id, opened_at, first_alert_type, last_open_end, resolved_at,
    window_count, anomaly_events, worst_severity
FROM {{episodes}}
