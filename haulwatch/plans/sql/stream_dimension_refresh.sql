WITH readings AS (
    SELECT *, if(ingestion_time + INTERVAL 2 HOUR < max(ingestion_time) OVER (), 1, 2)
        AS delivery_no
    FROM raw_telemetry
),
registers AS (
    SELECT *, 1 AS delivery_no FROM vehicle_dimension
    UNION ALL BY NAME
    SELECT *, 2 AS delivery_no FROM {{exported_register}}
)
SELECT kafka_partition, kafka_offset, vehicle_id, delivery_no,
    driver_name, route_name, max_speed_kmh AS rated_max_speed
FROM readings LEFT JOIN registers USING (vehicle_id, delivery_no)
