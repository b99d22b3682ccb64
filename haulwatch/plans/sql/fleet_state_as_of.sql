SELECT vehicle_id, route_id, driver_name, window_end, alert_type, severity,
    if(severity = 'NORMAL', 'RESOLVED', 'OPEN') AS alert_status,
    avg_speed_kmh, min_fuel_pct, last_lat, last_lon
FROM window_history
WHERE window_end <= (SELECT max(window_end) - INTERVAL 90 MINUTE FROM window_history)
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id ORDER BY window_end DESC, route_id NULLS LAST) = 1
