WITH readings AS (SELECT * FROM raw_telemetry)
SELECT *, (SELECT max(ingestion_time) FROM readings) AS ingestion_time FROM {{window_stats}}
