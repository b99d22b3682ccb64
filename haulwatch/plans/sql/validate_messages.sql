WITH typed AS (
    SELECT *, [
        json_type(payload, '$.' || name)
        FOR name IN ['lat', 'lon', 'speed_kmh', 'fuel_pct', 'engine_temp_c', 'odometer_km']
    ] AS measure_types
    FROM {{parsed_messages}}
)
SELECT kafka_partition, kafka_offset, if(payload IS NULL, 'bad_json', concat_ws(',',
    CASE WHEN list_count(measure_types) < 6 OR NOT list_has_all(
        json_keys(payload), ['vehicle_id', 'timestamp', 'event_type', 'route_id']
    ) THEN 'missing_field' END,
    CASE WHEN (payload ->> 'vehicle_id') IS NULL THEN 'no_vehicle' END,
    CASE WHEN event_time IS NULL THEN 'bad_time' END,
    CASE WHEN event_time > kafka_enqueue_time + INTERVAL 5 MINUTE THEN 'future_time' END,
    CASE WHEN list_has_any(measure_types, ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'])
        THEN 'bad_number' END,
    CASE WHEN try_cast((payload -> 'fuel_pct')::VARCHAR AS DOUBLE) NOT BETWEEN 0 AND 100
        THEN 'fuel_range' END,
    CASE WHEN try_cast((payload -> 'speed_kmh')::VARCHAR AS DOUBLE) < 0 THEN 'negative_speed' END
)) AS reasons
FROM typed
WHERE reasons != ''
