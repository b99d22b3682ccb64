WITH steps AS (
    SELECT vehicle_id, lag(fuel_pct) OVER ordered - fuel_pct::DOUBLE AS used,
        odometer_km::DOUBLE - lag(odometer_km) OVER ordered AS driven
    FROM {{timed_readings}}
    WHERE odometer_km IS NOT NULL AND fuel_pct BETWEEN 0 AND 100
    WINDOW ordered AS (PARTITION BY vehicle_id ORDER BY event_time, kafka_partition, kafka_offset)
)
SELECT vehicle_id, count(*) FILTER (used < -5) AS refuel_count,
    coalesce(sum(used) FILTER (used >= -5), 0) AS fuel_used_pct,
    coalesce(sum(driven) FILTER (used >= -5), 0) AS distance_km,
    CASE WHEN distance_km >= 1 THEN 100 * fuel_used_pct / distance_km END AS pct_per_100km
FROM steps
WHERE used IS NOT NULL
GROUP BY vehicle_id
