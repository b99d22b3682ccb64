SELECT route_name, as_of, count(*) AS total_windows,
    count(*) FILTER (anomaly_event_count > 0) AS anomaly_windows,
    floor(1000 * (total_windows - anomaly_windows) / total_windows + 0.5) / 10 AS sla_pct
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, window_start) + to_minutes(unnest(range(5, 61, 5)))
        AS as_of
    FROM window_history
)
GROUP BY route_name, as_of
