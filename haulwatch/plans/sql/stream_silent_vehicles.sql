SELECT vehicle_id, event_time AS last_seen, event_time + INTERVAL 5 MINUTE AS alert_time,
    route_id, lat AS last_lat, lon AS last_lon
FROM {{trusted_readings}}
QUALIFY alert_time < time_bucket(INTERVAL 1 SECOND, {{watermark}})
    AND (lead(event_time) OVER (
        PARTITION BY vehicle_id ORDER BY event_time, kafka_partition, kafka_offset
    ) <= alert_time) IS NOT TRUE
