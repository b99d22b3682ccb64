SELECT kafka_partition, kafka_offset, vehicle_id, route_id, event_time, lat, lon,
    lat - least(greatest(lat, lat_min), lat_max) AS lat_excess,
    lon - least(greatest(lon, lon_min), lon_max) AS lon_excess
FROM raw_telemetry JOIN route_bounds USING (route_id)
WHERE abs(lat_excess) + abs(lon_excess) > 0
