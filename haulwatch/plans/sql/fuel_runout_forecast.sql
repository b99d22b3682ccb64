WITH levels AS (
    SELECT vehicle_id, event_time, fuel_pct::DOUBLE AS fuel, row_number() OVER ordered AS place,
        fuel_pct::DOUBLE - lag(fuel_pct) OVER ordered > 5 AS is_refuel
    FROM {{timed_readings}}
    WHERE fuel_pct BETWEEN 0 AND 100 AND event_time
        BETWEEN kafka_enqueue_time - INTERVAL 24 HOUR AND kafka_enqueue_time + INTERVAL 5 MINUTE
    WINDOW ordered AS (PARTITION BY vehicle_id ORDER BY event_time, kafka_partition, kafka_offset)
),
kept AS (
    SELECT *, (epoch_us(event_time) - max(epoch_us(event_time)) OVER vehicle) / 3.6e9 AS clock_h
    FROM levels
    WINDOW vehicle AS (PARTITION BY vehicle_id)
    QUALIFY place >= max(if(is_refuel, place, 1)) OVER vehicle
)
SELECT vehicle_id, count(*) AS reading_count, max(event_time) AS last_time,
    -regr_slope(fuel, clock_h) AS burn_pct_per_hour,
    regr_intercept(fuel, clock_h) AS fitted_fuel_pct,
    greatest((fitted_fuel_pct - 15) / nullif(burn_pct_per_hour, 0), 0) AS hours_to_alert
FROM kept
GROUP BY vehicle_id
HAVING reading_count >= 10 AND last_time >= min(event_time) + INTERVAL 1 MINUTE
    AND burn_pct_per_hour > 0.1
