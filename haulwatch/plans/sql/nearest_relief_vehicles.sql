WITH placed AS (
    SELECT vehicle_id, alert_status, severity, window_end, v.driver_name, capacity_kg,
        radians(last_lat) AS lat, radians(last_lon) AS lon
    FROM alert_snapshot LEFT JOIN vehicle_dimension v USING (vehicle_id)
    WHERE last_lat BETWEEN -90 AND 90 AND last_lon BETWEEN -180 AND 180
),
pairs AS (
    SELECT a.vehicle_id, b.vehicle_id AS relief_vehicle_id, b.driver_name AS relief_driver_name,
        b.capacity_kg AS relief_capacity_kg, b.window_end AS relief_seen_at,
        2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2
            + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS distance_km
    FROM placed a JOIN placed b ON b.capacity_kg >= coalesce(a.capacity_kg, b.capacity_kg)
    WHERE a.alert_status = 'OPEN' AND a.severity = 'CRITICAL' AND b.alert_status = 'RESOLVED'
)
SELECT *, (row_number() OVER (
    PARTITION BY vehicle_id ORDER BY round(distance_km * 1000), relief_vehicle_id
))::INT AS relief_rank
FROM pairs
QUALIFY relief_rank <= 3
