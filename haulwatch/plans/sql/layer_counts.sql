SELECT 'bronze' AS layer, count(*) AS row_count FROM raw_telemetry
UNION ALL SELECT 'silver', count(*) FROM window_history
UNION ALL SELECT 'gold', count(*) FROM alert_snapshot
UNION ALL SELECT 'reference', count(*) FROM vehicle_dimension
