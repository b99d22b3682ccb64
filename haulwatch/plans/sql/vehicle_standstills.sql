WITH usable AS (
    SELECT DISTINCT *, speed_kmh <= 1 AS is_standing FROM raw_telemetry
    WHERE speed_kmh >= 0 AND event_time
        BETWEEN kafka_enqueue_time - INTERVAL 24 HOUR AND kafka_enqueue_time + INTERVAL 5 MINUTE
),
numbered AS (
    SELECT *, row_number() OVER history AS place, lead(event_time) OVER history AS next_time,
        count(*) FILTER (NOT is_standing) OVER history AS moves
    FROM usable
    WINDOW history AS (PARTITION BY vehicle_id ORDER BY event_time, kafka_partition, kafka_offset)
)
SELECT vehicle_id, min(event_time) AS stopped_at, last(next_time ORDER BY place) AS moved_at,
    (epoch_us(max(event_time)) - epoch_us(stopped_at)) / 1e6 AS standing_s,
    first(lat ORDER BY place) FILTER (abs(lat) <= 90 AND abs(lon) <= 180) AS lat,
    first(lon ORDER BY place) FILTER (abs(lat) <= 90 AND abs(lon) <= 180) AS lon,
    first(fuel_pct::DOUBLE ORDER BY place) FILTER (fuel_pct BETWEEN 0 AND 100)
        - last(fuel_pct ORDER BY place) FILTER (fuel_pct BETWEEN 0 AND 100) AS fuel_lost_pct
FROM numbered
WHERE is_standing
GROUP BY vehicle_id, moves
HAVING standing_s >= 60
