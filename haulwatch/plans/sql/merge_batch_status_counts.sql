SELECT ingestion_time AS batch_time, count(*) AS row_count,
    count(*) FILTER (place = 1 AND severity != 'NORMAL') AS open_count,
    count(*) FILTER (place = 1 AND severity = 'NORMAL') AS resolved_count
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ingestion_time, vehicle_id ORDER BY window_end DESC, route_id NULLS LAST
    ) AS place
    FROM window_history
)
GROUP BY ingestion_time
