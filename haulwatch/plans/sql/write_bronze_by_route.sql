SELECT nullif(route_id, '') AS route_id, count(*) AS row_count,
    count(DISTINCT vehicle_id) AS vehicle_count,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM raw_telemetry
GROUP BY 1
