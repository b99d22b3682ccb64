SELECT vehicle_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS event_count, count(*) FILTER (event_type != 'normal') AS anomaly_event_count,
    avg(speed_kmh) AS avg_speed_kmh, max(speed_kmh) AS max_speed_kmh,
    max(engine_temp_c) AS max_engine_temp_c, min(fuel_pct) AS min_fuel_pct
FROM (
    SELECT *,
        time_bucket(INTERVAL 1 MINUTE, event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM {{trusted_readings}}
)
WHERE window_start + INTERVAL 5 MINUTE <= {{watermark}}
GROUP BY vehicle_id, window_start
