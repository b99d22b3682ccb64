WITH placed AS (
    SELECT *, greatest(lat - lat_max, lat_min - lat, lon - lon_max, lon_min - lon) AS excess,
        row_number() OVER (ORDER BY event_time, kafka_partition, kafka_offset) AS place
    FROM {{timed_readings}} JOIN route_bounds USING (route_id)
    WHERE lat IS NOT NULL AND lon IS NOT NULL
),
grouped AS (
    SELECT *, sum(if(excess <= 0, 1, 0)) OVER later AS inside_later,
        min(event_time) FILTER (excess <= 0) OVER later AS returned_at
    FROM placed
    WINDOW later AS (PARTITION BY vehicle_id ORDER BY place DESC)
)
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY min(place)) AS excursion_no,
    first(route_id ORDER BY place) AS route_id, min(event_time) AS left_at,
    max(event_time) AS last_outside_at, returned_at,
    count(*) AS reading_count, max(excess) AS max_excess_deg
FROM grouped
WHERE excess > 0
GROUP BY vehicle_id, inside_later, returned_at
