-- The alerting minutes that the same NORMAL minute follows are one episode.
SELECT vehicle_id, resolved_at,
    min(window_start) AS opened_at,
    max(window_end) AS last_open_end,
    first(alert_type ORDER BY window_start) AS first_alert_type,
    first(severity ORDER BY window_start) AS first_severity,
    first(home_depot ORDER BY window_start) AS home_depot,
    count(*) AS window_count,
    sum(anomaly_event_count)::BIGINT AS anomaly_events,
    first(severity ORDER BY
        list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], severity) NULLS LAST, severity
    ) AS worst_severity
FROM (
    SELECT *, min(window_start) FILTER (severity = 'NORMAL')
        OVER (PARTITION BY vehicle_id ORDER BY window_start DESC) AS resolved_at
    FROM {{vehicle_minutes}}
)
WHERE severity != 'NORMAL'
GROUP BY vehicle_id, resolved_at
