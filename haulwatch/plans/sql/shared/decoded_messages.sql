-- Cast to text, a JSON string keeps its quotes, so only JSON numbers convert.
SELECT payload ->> 'vehicle_id' AS vehicle_id, event_time,
    try_cast((payload -> 'lat')::VARCHAR AS DOUBLE) AS lat,
    try_cast((payload -> 'lon')::VARCHAR AS DOUBLE) AS lon,
    try_cast((payload -> 'speed_kmh')::VARCHAR AS FLOAT) AS speed_kmh,
    try_cast((payload -> 'fuel_pct')::VARCHAR AS FLOAT) AS fuel_pct,
    try_cast((payload -> 'engine_temp_c')::VARCHAR AS FLOAT) AS engine_temp_c,
    try_cast((payload -> 'odometer_km')::VARCHAR AS FLOAT) AS odometer_km,
    payload ->> 'event_type' AS event_type, payload ->> 'route_id' AS route_id,
    kafka_partition, kafka_offset, kafka_enqueue_time
FROM {{parsed_messages}}
WHERE (payload ->> 'vehicle_id') IS NOT NULL
