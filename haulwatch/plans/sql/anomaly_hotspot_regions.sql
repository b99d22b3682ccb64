WITH RECURSIVE placed AS (
    SELECT vehicle_id, floor(lat * 100)::INT AS y, floor(lon * 100)::INT AS x,
        event_type != 'normal' AS is_anomalous
    FROM (SELECT DISTINCT * FROM raw_telemetry)
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
hot AS (
    SELECT y, x FROM placed
    GROUP BY y, x
    HAVING count(*) FILTER (is_anomalous) * 10 >= greatest(30, count(*))
),
reached(y, x, origin) AS (
    SELECT y, x, [y, x] FROM hot
    UNION
    SELECT h.y, h.x, origin
    FROM reached r JOIN hot h ON h.y BETWEEN r.y - 1 AND r.y + 1 AND h.x BETWEEN r.x - 1 AND r.x + 1
    WHERE origin < [h.y, h.x]
)
SELECT region[1] AS cell_lat, region[2] AS cell_lon, count(DISTINCT (y, x)) AS cell_count,
    count(*) AS reading_count, count(*) FILTER (is_anomalous) AS anomaly_count,
    count(DISTINCT vehicle_id) FILTER (is_anomalous) AS vehicle_count
FROM (SELECT y, x, min(origin) AS region FROM reached GROUP BY y, x) JOIN placed USING (y, x)
GROUP BY region
