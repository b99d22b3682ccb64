SELECT route_name, count(*) AS total_windows,
    count(*) FILTER (anomaly_event_count > 0) AS anomaly_windows,
    floor(1000 * count(*) FILTER (anomaly_event_count = 0) / count(*) + 0.5) / 10 AS sla_pct
FROM {{last_hour}}
GROUP BY route_name
