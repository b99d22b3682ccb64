SELECT row_number() OVER (ORDER BY
        list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], severity) NULLS LAST,
        anomaly_event_count DESC, vehicle_id
    )::INT AS row_rank,
    vehicle_id, driver_name, route_name, alert_type, severity, anomaly_event_count
FROM alert_snapshot
WHERE alert_status = 'OPEN'
QUALIFY row_rank <= 10
