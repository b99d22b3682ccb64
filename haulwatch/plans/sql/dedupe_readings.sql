SELECT *, count(*) OVER reading AS copies
FROM raw_telemetry
WINDOW reading AS (PARTITION BY
    vehicle_id, event_time, CASE WHEN event_time IS NULL THEN (kafka_partition, kafka_offset) END)
QUALIFY row_number() OVER (reading ORDER BY kafka_enqueue_time, kafka_partition, kafka_offset) = 1
