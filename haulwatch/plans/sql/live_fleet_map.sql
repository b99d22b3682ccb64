WITH heard AS (
    SELECT vehicle_id, max(event_time) AS last_seen,
        last(r ORDER BY event_time, kafka_partition, kafka_offset)
            FILTER (lat IS NOT NULL AND lon IS NOT NULL) AS fix
    FROM {{trusted_readings}} r
    GROUP BY vehicle_id
)
SELECT coalesce(h.vehicle_id, v.vehicle_id) AS vehicle_id, v.vehicle_id IS NOT NULL AS is_listed,
    driver_name, last_seen, fix.lat AS lat, fix.lon AS lon, fix.event_time AS position_time,
    CASE WHEN last_seen IS NULL THEN 'never'
        WHEN last_seen + INTERVAL 5 MINUTE < (SELECT max(ingestion_time) FROM raw_telemetry)
            THEN 'silent'
        ELSE 'live' END AS signal_state
FROM heard h FULL JOIN vehicle_dimension v ON v.vehicle_id = h.vehicle_id
