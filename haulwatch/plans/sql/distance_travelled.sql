WITH steps AS (
    SELECT *, row_number() OVER ordered AS place,
        (epoch_us(event_time) - lag(epoch_us(event_time)) OVER ordered) / 1e6 AS step_s,
        step_s <= 60 AND speed_kmh >= 0 AS is_counted
    FROM {{timed_readings}}
    WINDOW ordered AS (PARTITION BY vehicle_id ORDER BY event_time, kafka_partition, kafka_offset)
)
SELECT vehicle_id,
    coalesce(sum(speed_kmh * step_s / 3600) FILTER (is_counted), 0) AS distance_km,
    coalesce(sum(step_s) FILTER (is_counted), 0) AS counted_seconds,
    count(*) FILTER (step_s > 60) AS long_gaps,
    arg_max(odometer_km, place)::DOUBLE - arg_min(odometer_km, place) AS odometer_distance_km
FROM steps
GROUP BY vehicle_id
