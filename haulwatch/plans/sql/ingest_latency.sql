WITH legs AS (
    SELECT unnest(['event_to_enqueue', 'enqueue_to_ingestion', 'event_to_ingestion']) AS leg
),
delays AS (
    SELECT leg, CASE leg
        WHEN 'event_to_enqueue' THEN epoch_us(kafka_enqueue_time) - epoch_us(event_time)
        WHEN 'enqueue_to_ingestion' THEN epoch_us(ingestion_time) - epoch_us(kafka_enqueue_time)
        ELSE epoch_us(ingestion_time) - epoch_us(event_time) END / 1e6 AS delay_s
    FROM legs LEFT JOIN raw_telemetry ON true
)
SELECT leg, count(delay_s) AS reading_count,
    quantile_cont(delay_s, 0.5) AS median_s, quantile_cont(delay_s, 0.95) AS p95_s,
    max(delay_s) AS max_s, avg((delay_s <= 60)::INT) AS within_target_share
FROM delays
GROUP BY leg
