SELECT vehicle_id, count(*) AS reading_count, count(*) - count(event_time) AS untimed_count,
    count(*) FILTER (event_time > kafka_enqueue_time + INTERVAL 5 MINUTE) AS ahead_count,
    count(*) FILTER (event_time < kafka_enqueue_time - INTERVAL 24 HOUR) AS behind_count,
    max(epoch_us(event_time) - epoch_us(kafka_enqueue_time)) / 1e6 AS max_lead_s
FROM raw_telemetry
GROUP BY vehicle_id
HAVING greatest(untimed_count, ahead_count, behind_count) > 0
