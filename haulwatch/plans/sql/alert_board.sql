SELECT vehicle_id, driver_name, route_name, alert_status, severity, alert_type,
    round(avg_speed_kmh::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS avg_speed,
    round(avg_engine_temp_c::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS engine_temp,
    round(min_fuel_pct::DOUBLE::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS fuel_pct,
    last_updated_at,
    coalesce(list_position(['CRITICAL', 'HIGH', 'MEDIUM', 'LOW'], severity), 5) AS severity_rank
FROM alert_snapshot
