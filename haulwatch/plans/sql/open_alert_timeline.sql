WITH states AS (
    SELECT severity, window_end AS since,
        lead(window_end, 1, 'infinity') OVER (PARTITION BY vehicle_id ORDER BY window_end) AS until
    FROM {{vehicle_minutes}}
)
SELECT as_of, count(*) AS fleet_size, count(*) FILTER (severity != 'NORMAL') AS open_alerts,
    count(*) FILTER (severity = 'CRITICAL') AS critical_alerts,
    100 * (fleet_size - open_alerts) / fleet_size AS health_score
FROM (SELECT DISTINCT window_end AS as_of FROM window_history)
JOIN states ON since <= as_of AND as_of < until
GROUP BY as_of
