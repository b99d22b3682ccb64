SELECT row_number() OVER (ORDER BY window_start DESC, vehicle_id, route_id NULLS LAST)::INT
        AS row_rank,
    vehicle_id, driver_name, window_start, window_end,
    round(avg_speed_kmh::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE AS avg_speed,
    alert_type, severity, event_count
FROM window_history
QUALIFY row_rank <= 10
