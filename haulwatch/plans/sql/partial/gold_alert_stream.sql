WITH candidates AS (
    SELECT *, 1 AS turn FROM alert_snapshot
    UNION ALL BY NAME
    SELECT *, 2 AS turn FROM {{newest_windows}}
)
SELECT vehicle_id,
    first_value(driver_name) OVER arrival AS driver_name,
    first_value(route_name) OVER arrival AS route_name,
    first_value(home_depot) OVER arrival AS home_depot,
    alert_type, severity, alert_status, avg_speed_kmh, rated_max_speed, speed_pct_of_max,
    avg_engine_temp_c, min_fuel_pct, anomaly_event_count, last_lat, last_lon,
    window_start, window_end
FROM candidates
WINDOW arrival AS (PARTITION BY vehicle_id ORDER BY turn)
QUALIFY lead(turn) OVER arrival IS NULL
