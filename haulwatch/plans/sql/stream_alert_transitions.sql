WITH taken AS (
    SELECT * FROM window_history
    QUALIFY (window_start <= max(window_start) OVER (
        PARTITION BY vehicle_id
        ORDER BY time_bucket(INTERVAL 1 HOUR, ingestion_time), window_start, route_id NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
),
changes AS (
    SELECT vehicle_id, window_start, alert_type, severity,
        lag(severity, 1, 'NORMAL') OVER (PARTITION BY vehicle_id ORDER BY window_start)
            AS previous_severity
    FROM taken
    QUALIFY severity != previous_severity
)
SELECT *,
    CASE 'NORMAL' WHEN previous_severity THEN 'opened' WHEN severity THEN 'resolved'
        ELSE 'changed' END AS transition,
    max(window_start) FILTER (previous_severity = 'NORMAL')
        OVER (PARTITION BY vehicle_id ORDER BY window_start) AS alert_raised_at
FROM changes
