-- The silver rows for `readings`, which the enclosing query defines.
WITH stats AS (
    SELECT vehicle_id, route_id, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
        avg(speed_kmh) AS avg_speed_kmh, max(speed_kmh) AS max_speed_kmh,
        avg(engine_temp_c) AS avg_engine_temp_c, max(engine_temp_c) AS max_engine_temp_c,
        min(fuel_pct) AS min_fuel_pct,
        count(*) AS event_count, count(*) FILTER (event_type != 'normal') AS anomaly_event_count,
        last(r ORDER BY event_time, kafka_partition, kafka_offset) AS newest
    FROM readings r
    WHERE event_time IS NOT NULL
    GROUP BY vehicle_id, route_id, window_start
)
SELECT w.* EXCLUDE (newest), window_start + INTERVAL 1 MINUTE AS window_end,
    newest.event_type AS alert_type, coalesce(s.severity, 'NORMAL') AS severity,
    newest.lat AS last_lat, newest.lon AS last_lon,
    driver_name, route_name, vehicle_type, v.max_speed_kmh AS rated_max_speed, home_depot,
    round((avg_speed_kmh / nullif(v.max_speed_kmh, 0) * 100)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE
        AS speed_pct_of_max
FROM stats w
LEFT JOIN {{severities}} s ON s.event_type = w.newest.event_type
LEFT JOIN vehicle_dimension v ON v.vehicle_id = w.vehicle_id
