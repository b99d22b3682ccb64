-- Of the rows that share a vehicle and a time, the one with the greatest speed is chosen.
SELECT vehicle_id, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
    count(*) AS event_count, min(event_time) AS first_event_time,
    max(event_time) AS last_event_time, avg(speed_kmh) AS avg_speed_kmh
FROM (
    SELECT DISTINCT ON (vehicle_id, event_time) * FROM {{trusted_readings}}
    ORDER BY speed_kmh DESC NULLS LAST
)
GROUP BY vehicle_id, window_start
HAVING window_start + INTERVAL 1 MINUTE <= {{watermark}}
