SELECT vehicle_id, driver_name, route_name, alert_status, severity, alert_type,
    round(avg_speed_kmh::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS avg_speed,
    round(min_fuel_pct::DOUBLE::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS fuel_pct,
    coalesce(list_position(['CRITICAL', 'MEDIUM'], severity), 3) AS severity_rank
FROM alert_snapshot
