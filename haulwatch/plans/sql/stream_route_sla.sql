WITH windows AS (
    SELECT vehicle_id, route_id, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
        bool_or(event_type != 'normal') AS is_anomalous
    FROM {{trusted_readings}}
    GROUP BY ALL
)
SELECT route_name, time_bucket(INTERVAL 15 MINUTE, window_start) AS period_start,
    count(*) AS total_windows, count(*) FILTER (is_anomalous) AS anomaly_windows,
    floor(1000 * (total_windows - anomaly_windows) / total_windows + 0.5) / 10 AS sla_pct
FROM windows LEFT JOIN vehicle_dimension USING (vehicle_id)
GROUP BY route_name, period_start
HAVING period_start + INTERVAL 15 MINUTE <= {{watermark}}
