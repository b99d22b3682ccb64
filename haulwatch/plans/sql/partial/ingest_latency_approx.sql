SELECT time_bucket(INTERVAL 1 HOUR, ingestion_time) AS hour_start, kafka_partition,
    count(*) AS reading_count, max(delay_s) AS max_s,
    avg((delay_s <= 60)::INT) AS within_target_share
FROM (
    SELECT *, (epoch_us(ingestion_time) - epoch_us(event_time)) / 1e6 AS delay_s FROM raw_telemetry
)
WHERE event_time IS NOT NULL
GROUP BY ALL
