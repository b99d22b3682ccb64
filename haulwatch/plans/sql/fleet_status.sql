SELECT vehicle_id, driver_name, route_name, alert_status, severity, alert_type,
    round(avg_speed_kmh::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS avg_speed_kmh,
    rated_max_speed AS rated_max_kmh,
    round(speed_pct_of_max::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS speed_pct,
    round(avg_engine_temp_c::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS engine_temp_c,
    round(min_fuel_pct::DOUBLE::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS fuel_pct,
    last_lat, last_lon, alert_raised_at, last_updated_at,
    coalesce(list_position(['CRITICAL', 'WARNING'], severity), 3) AS severity_rank
FROM alert_snapshot
