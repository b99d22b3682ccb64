WITH candidates AS (
    SELECT 'engine_overheat' AS alert_type, unnest([95, 100, 110, 120]) AS threshold
    UNION ALL SELECT 'fuel_critical', unnest([5, 10, 15, 20])
    UNION ALL SELECT 'speed_breach', unnest([100, 110, 115, 125])
),
readings AS (
    SELECT r.*, max_speed_kmh,
        (vehicle_id, time_bucket(INTERVAL 1 MINUTE, event_time)) AS vehicle_minute
    FROM raw_telemetry r LEFT JOIN vehicle_dimension USING (vehicle_id)
    WHERE event_time IS NOT NULL
)
SELECT alert_type, threshold, count(vehicle_id) AS reading_count,
    count(DISTINCT vehicle_minute) AS minute_count, count(DISTINCT vehicle_id) AS vehicle_count
FROM candidates LEFT JOIN readings ON CASE alert_type
    WHEN 'engine_overheat' THEN engine_temp_c > threshold
    WHEN 'fuel_critical' THEN fuel_pct < threshold
    ELSE max_speed_kmh > 0 AND speed_kmh::DOUBLE * 100 > threshold * max_speed_kmh END
GROUP BY alert_type, threshold
