WITH capped AS (
    SELECT r.*,
        CASE WHEN lat IS NOT NULL THEN least(greatest(lat, lat_min), lat_max) END AS new_lat,
        CASE WHEN lon IS NOT NULL THEN least(greatest(lon, lon_min), lon_max) END AS new_lon,
        CASE WHEN speed_kmh IS NOT NULL
            THEN least(greatest(speed_kmh, 0), if(max_speed_kmh > 0, max_speed_kmh, NULL))
        END::FLOAT AS new_speed,
        CASE WHEN fuel_pct IS NOT NULL THEN least(greatest(fuel_pct, 0), 100) END AS new_fuel,
        CASE WHEN engine_temp_c IS NOT NULL THEN least(greatest(engine_temp_c, 60), 95) END
            AS new_temp
    FROM raw_telemetry r
    LEFT JOIN vehicle_dimension v ON v.vehicle_id = r.vehicle_id
    LEFT JOIN route_bounds b ON b.route_id = r.route_id
)
SELECT kafka_partition, kafka_offset, vehicle_id, event_time, new_lat AS lat, new_lon AS lon,
    new_speed AS speed_kmh, new_fuel AS fuel_pct, new_temp AS engine_temp_c,
    len([changed FOR changed IN [
        new_lat != c.lat, new_lon != c.lon, new_speed != c.speed_kmh,
        new_fuel != c.fuel_pct, new_temp != c.engine_temp_c
    ] IF changed])::INT AS clamped_count
FROM capped c
