WITH picked AS (
    SELECT vehicle_id, route_id, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
        last(r ORDER BY event_time, kafka_partition, kafka_offset) AS newest,
        last(r ORDER BY list_position(['NORMAL', 'LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], severity),
            event_time, kafka_partition, kafka_offset) AS worst
    FROM {{classified_readings}} r
    WHERE event_time IS NOT NULL
    GROUP BY vehicle_id, route_id, window_start
)
SELECT vehicle_id, route_id, window_start,
    newest.event_type AS last_alert_type, newest.severity AS last_severity,
    worst.event_type AS worst_alert_type, worst.severity AS worst_severity,
    worst.event_time AS worst_time
FROM picked
WHERE newest.severity != worst.severity
