-- The readings whose clock is at most five minutes ahead of the broker's.
SELECT * FROM raw_telemetry WHERE event_time <= kafka_enqueue_time + INTERVAL 5 MINUTE
