-- The offer with the greatest window end wins, and among equals the latest one.
WITH batched AS (
    SELECT *, max(ingestion_time) OVER (PARTITION BY time_bucket(INTERVAL 1 HOUR, ingestion_time))
        AS last_updated_at
    FROM window_history
),
offers AS (
    SELECT *, last_updated_at AS turn,
        if(severity = 'NORMAL', 'RESOLVED', 'OPEN') AS alert_status,
        if(severity = 'NORMAL', NULL, last_updated_at) AS alert_raised_at,
        if(severity = 'NORMAL', last_updated_at, NULL) AS resolved_at
    FROM batched
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, last_updated_at ORDER BY window_end DESC, route_id NULLS LAST) = 1
    UNION ALL BY NAME
    SELECT * FROM alert_snapshot
)
SELECT vehicle_id,
    first_value(driver_name) OVER arrival AS driver_name,
    first_value(route_name) OVER arrival AS route_name,
    first_value(home_depot) OVER arrival AS home_depot,
    alert_type, severity, alert_status, avg_speed_kmh, rated_max_speed, speed_pct_of_max,
    avg_engine_temp_c, min_fuel_pct, anomaly_event_count, last_lat, last_lon,
    window_start, window_end, alert_raised_at, last_updated_at, resolved_at
FROM offers
WINDOW arrival AS (PARTITION BY vehicle_id ORDER BY turn NULLS FIRST)
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id ORDER BY window_end DESC, turn DESC NULLS LAST) = 1
