SELECT vehicle_id, driver_name, route_name, home_depot, min_fuel_pct, alert_status,
    last_lat, last_lon, window_end
FROM alert_snapshot
WHERE min_fuel_pct < 15
