SELECT time_bucket(INTERVAL 1 MINUTE, kafka_enqueue_time) AS minute_start, kafka_partition,
    count(*) AS event_count, count(*) / 60 AS events_per_second,
    count(DISTINCT vehicle_id) AS active_vehicles
FROM raw_telemetry
GROUP BY ALL
