SELECT count(*) AS fleet_size, count(*) FILTER (alert_status = 'OPEN') AS open_alerts,
    count(*) FILTER (alert_status = 'OPEN' AND severity = 'CRITICAL') AS critical_alerts,
    floor(1000 * (fleet_size - open_alerts) / nullif(fleet_size, 0) + 0.5) / 10 AS health_score
FROM alert_snapshot
