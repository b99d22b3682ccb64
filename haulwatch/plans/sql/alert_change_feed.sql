WITH states AS (
    SELECT vehicle_id, alert_type, severity, alert_status, window_end, false AS is_new
    FROM alert_snapshot
    UNION ALL
    SELECT vehicle_id, alert_type, severity, alert_status, window_end, true FROM {{newest_windows}}
)
SELECT * EXCLUDE (is_new),
    if(count(*) OVER (PARTITION BY vehicle_id) = 1,
        if(is_new, 'insert', 'delete'),
        if(is_new, 'update_postimage', 'update_preimage')) AS change_type
FROM states
QUALIFY count(*) OVER (PARTITION BY vehicle_id, alert_type, severity, alert_status) = 1
