WITH windows AS (
    SELECT vehicle_id, route_id, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
        bool_or(event_type != 'normal') AS is_anomalous
    FROM raw_telemetry
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT route_name, time_bucket(INTERVAL 1 HOUR, window_start) AS hour_start,
    count(DISTINCT vehicle_id) AS vehicle_count,
    count(*) AS total_windows, count(*) FILTER (is_anomalous) AS anomaly_windows,
    floor(1000 * (total_windows - anomaly_windows) / total_windows + 0.5) / 10 AS sla_pct
FROM windows LEFT JOIN vehicle_dimension USING (vehicle_id)
GROUP BY route_name, hour_start
