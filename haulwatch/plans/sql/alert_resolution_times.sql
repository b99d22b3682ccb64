SELECT home_depot, first_severity AS severity,
    count(*) AS episode_count, count(resolved_at) AS resolved_count,
    count(*) FILTER (reopened_at <= resolved_at + INTERVAL 5 MINUTE) AS reopened_count,
    avg(epoch(resolved_at) - epoch(opened_at)) AS avg_resolution_s,
    max(epoch(resolved_at) - epoch(opened_at)) AS max_resolution_s
FROM (
    SELECT *, lead(opened_at) OVER (PARTITION BY vehicle_id ORDER BY opened_at) AS reopened_at
    FROM {{episodes}}
)
GROUP BY home_depot, first_severity
