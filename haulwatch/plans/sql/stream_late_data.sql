WITH readings AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, ingestion_time) AS delivery,
        time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start
    FROM {{trusted_readings}}
),
frontiers AS (
    SELECT delivery, max(max(event_time)) OVER (
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM readings
    GROUP BY delivery
),
marked AS (
    SELECT *, (window_start + INTERVAL 2 MINUTE <= frontier) IS TRUE AS is_dropped
    FROM readings JOIN frontiers USING (delivery)
)
SELECT vehicle_id, route_id, window_start,
    count(*) FILTER (NOT is_dropped) AS event_count, count(*) FILTER (is_dropped) AS dropped_count,
    avg(speed_kmh) FILTER (NOT is_dropped) AS avg_speed_kmh
FROM marked
WHERE window_start + INTERVAL 1 MINUTE <= {{watermark}}
GROUP BY ALL
