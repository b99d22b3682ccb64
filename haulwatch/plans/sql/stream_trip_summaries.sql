WITH marked AS (
    SELECT *, event_time > INTERVAL 5 MINUTE
        + lag(event_time) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS follows_pause
    FROM {{trusted_readings}}
),
numbered AS (
    SELECT *, sum(if(follows_pause, 1, 0)) OVER (PARTITION BY vehicle_id ORDER BY event_time)
        AS trip_no
    FROM marked
)
SELECT vehicle_id, min(event_time) AS trip_start, max(event_time) AS trip_end,
    count(*) AS event_count, count(*) FILTER (event_type != 'normal') AS anomaly_event_count,
    avg(speed_kmh) AS avg_speed_kmh, max(engine_temp_c) AS max_engine_temp_c,
    min(fuel_pct) AS min_fuel_pct
FROM numbered
GROUP BY vehicle_id, trip_no
HAVING trip_end + INTERVAL 5 MINUTE <= time_bucket(INTERVAL 1 MILLISECOND, {{watermark}})
