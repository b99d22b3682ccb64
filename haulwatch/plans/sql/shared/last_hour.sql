SELECT * FROM window_history
WHERE window_start >= (SELECT max(ingestion_time) - INTERVAL 1 HOUR FROM window_history)
