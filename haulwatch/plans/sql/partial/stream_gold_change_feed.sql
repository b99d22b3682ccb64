WITH batched AS (
    SELECT *, max(ingestion_time) OVER (PARTITION BY time_bucket(INTERVAL 1 HOUR, ingestion_time))
        AS last_updated_at
    FROM window_history
),
offers AS (
    SELECT *, dense_rank() OVER (ORDER BY last_updated_at) AS version,
        if(severity = 'NORMAL', 'RESOLVED', 'OPEN') AS alert_status,
        if(severity = 'NORMAL', NULL, last_updated_at) AS alert_raised_at,
        if(severity = 'NORMAL', last_updated_at, NULL) AS resolved_at
    FROM batched
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id, last_updated_at ORDER BY window_end DESC, route_id NULLS LAST) = 1
    UNION ALL BY NAME
    SELECT *, 0 AS version FROM alert_snapshot
),
states AS (
    SELECT version, row_number() OVER history = 1 AS is_first,
        lead(version) OVER history AS next_version,
        lead(last_updated_at) OVER history AS next_time, vehicle_id,
        first_value(driver_name) OVER history AS driver_name,
        first_value(route_name) OVER history AS route_name,
        first_value(home_depot) OVER history AS home_depot,
        alert_type, severity, alert_status, avg_speed_kmh, rated_max_speed, speed_pct_of_max,
        avg_engine_temp_c, min_fuel_pct, anomaly_event_count, last_lat, last_lon,
        window_start, window_end, alert_raised_at, last_updated_at, resolved_at
    FROM offers
    WINDOW history AS (PARTITION BY vehicle_id ORDER BY version)
)
SELECT version AS commit_version, last_updated_at AS commit_time,
    if(is_first, 'insert', 'update_postimage') AS change_type,
    * EXCLUDE (version, is_first, next_version, next_time)
FROM states WHERE version > 0
UNION ALL
SELECT next_version, next_time, 'update_preimage',
    * EXCLUDE (version, is_first, next_version, next_time)
FROM states WHERE next_version IS NOT NULL
