WITH measured AS (
    SELECT *, 'odometer_fell' AS violation, odometer_km AS current_value FROM {{timed_readings}}
    UNION ALL
    SELECT *, 'fuel_rose', fuel_pct FROM {{timed_readings}}
)
SELECT kafka_partition, kafka_offset, violation, vehicle_id, event_time, current_value,
    lag(event_time) OVER ordered AS previous_time,
    lag(current_value) OVER ordered AS previous_value
FROM measured
WHERE current_value IS NOT NULL
WINDOW ordered AS (
    PARTITION BY vehicle_id, violation ORDER BY event_time, kafka_partition, kafka_offset)
QUALIFY if(violation = 'fuel_rose', current_value > previous_value, current_value < previous_value)
