SELECT severity, count(*) AS vehicle_count, 100 * count(*) / sum(count(*)) OVER () AS fleet_pct
FROM alert_snapshot
GROUP BY severity
