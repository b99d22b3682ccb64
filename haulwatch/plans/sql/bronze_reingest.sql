SELECT DISTINCT kafka_partition, kafka_offset, vehicle_id, event_time,
    r.event_type AS alert_type, coalesce(s.severity, 'NORMAL') AS severity,
    if(kafka_enqueue_time + INTERVAL 30 MINUTE
        < (SELECT max(kafka_enqueue_time) FROM telemetry_messages), 1, 2) AS run_no
FROM {{decoded_messages}} r LEFT JOIN {{severities}} s ON s.event_type = r.event_type
