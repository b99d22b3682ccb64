SELECT time_bucket(INTERVAL 1 MINUTE, kafka_enqueue_time) AS minute_start, kafka_partition,
    count(*) AS message_count, count(*) / 60 AS messages_per_second
FROM telemetry_messages
GROUP BY minute_start, kafka_partition
HAVING minute_start + INTERVAL 2 MINUTE <= (SELECT max(kafka_enqueue_time) FROM telemetry_messages)
