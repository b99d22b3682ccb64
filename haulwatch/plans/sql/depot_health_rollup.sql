SELECT CASE grouping(home_depot, vehicle_type) WHEN 0 THEN 'type' WHEN 1 THEN 'depot'
        ELSE 'fleet' END AS grain,
    home_depot, vehicle_type, count(*) AS fleet_size,
    count(*) FILTER (severity != 'NORMAL') AS open_alerts,
    count(*) FILTER (severity = 'CRITICAL') AS critical_alerts,
    count(*) FILTER (min_fuel_pct < 15) AS low_fuel,
    100 * (fleet_size - open_alerts) / fleet_size AS health_score
FROM {{newest_windows}}
GROUP BY ROLLUP (home_depot, vehicle_type)
HAVING fleet_size > 0
