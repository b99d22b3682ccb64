SELECT vehicle_id, route_id, window_start, count(*) AS event_count,
    count(*) FILTER (event_type != 'normal') AS anomaly_event_count,
    count(*) FILTER (kafka_enqueue_time > window_start + INTERVAL 2 MINUTE) AS late_events,
    avg(speed_kmh) AS avg_speed_kmh, max(engine_temp_c) AS max_engine_temp_c,
    min(fuel_pct) AS min_fuel_pct,
    CASE late_events WHEN 0 THEN 'kept' WHEN event_count THEN 'inserted' ELSE 'updated' END
        AS outcome
FROM (SELECT *, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start FROM raw_telemetry)
WHERE event_time IS NOT NULL
GROUP BY vehicle_id, route_id, window_start
