SELECT r.vehicle_id, r.route_id,
    if(v.vehicle_id IS NULL, 'unknown_vehicle', 'wrong_route') AS reason,
    v.route_id AS assigned_route_id,
    count(*) AS reading_count, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM raw_telemetry r LEFT JOIN vehicle_dimension v ON v.vehicle_id = r.vehicle_id
WHERE v.vehicle_id IS NULL OR r.route_id IS DISTINCT FROM v.route_id
GROUP BY ALL
