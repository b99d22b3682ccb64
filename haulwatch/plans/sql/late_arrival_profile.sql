WITH frontiers AS (
    SELECT ingestion_time, max(max(event_time)) OVER (
        ORDER BY ingestion_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM {{trusted_readings}}
    GROUP BY ingestion_time
),
readings AS (SELECT * FROM {{trusted_readings}} JOIN frontiers USING (ingestion_time))
SELECT allowance_s, count(vehicle_id) AS lost_readings,
    count(DISTINCT vehicle_id) AS affected_vehicles,
    count(vehicle_id) / (SELECT nullif(count(*), 0) FROM readings) AS lost_share
FROM (SELECT unnest([0, 30, 60, 120, 300, 900, 1800]) AS allowance_s)
LEFT JOIN readings
    ON time_bucket(INTERVAL 1 MINUTE, event_time) + to_seconds(60 + allowance_s) <= frontier
GROUP BY allowance_s
