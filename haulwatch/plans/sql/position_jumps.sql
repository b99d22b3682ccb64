WITH usable AS (
    SELECT DISTINCT * FROM raw_telemetry
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND event_time
        BETWEEN kafka_enqueue_time - INTERVAL 24 HOUR AND kafka_enqueue_time + INTERVAL 5 MINUTE
)
SELECT kafka_partition, kafka_offset, vehicle_id, event_time, lat, lon,
    (epoch_us(event_time) - epoch_us(lag(event_time) OVER history)) / 1e6 AS elapsed_s,
    2 * 6371 * asin(least(1, sqrt(sin(radians(lat - lag(lat) OVER history) / 2) ** 2
        + cos(radians(lat)) * cos(radians(lag(lat) OVER history))
            * sin(radians(lon - lag(lon) OVER history) / 2) ** 2))) AS jump_km
FROM usable
WINDOW history AS (PARTITION BY vehicle_id ORDER BY event_time, kafka_partition, kafka_offset)
QUALIFY jump_km > elapsed_s * 250 / 3600 + 1
