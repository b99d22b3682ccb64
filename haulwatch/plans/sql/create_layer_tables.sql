WITH described AS (
    SELECT 'bronze' AS layer, 'raw_telemetry' AS table_name, * FROM (DESCRIBE raw_telemetry)
    UNION ALL SELECT 'silver', 'vehicle_window_stats', * FROM (DESCRIBE window_history)
    UNION ALL SELECT 'gold', 'fleet_alerts', * FROM (DESCRIBE alert_snapshot)
    UNION ALL SELECT 'reference', 'vehicle_dimension', * FROM (DESCRIBE vehicle_dimension)
)
SELECT layer, table_name, column_name,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
    layer = 'bronze' AND column_name = 'route_id' AS is_partition
FROM described
