WITH last_message AS (SELECT max(kafka_enqueue_time) AS enqueued FROM telemetry_messages),
bronze AS (
    SELECT m.*, 1 + (kafka_enqueue_time >= enqueued - INTERVAL 40 MINUTE)::INT
        + (kafka_enqueue_time >= enqueued - INTERVAL 20 MINUTE)::INT AS run
    FROM {{decoded_messages}} m, last_message
),
accepted AS (SELECT * FROM bronze WHERE event_time <= kafka_enqueue_time + INTERVAL 5 MINUTE),
watermarks AS (
    SELECT runs,
        (SELECT max(event_time) - INTERVAL 1 MINUTE FROM accepted WHERE run <= runs) AS closed
    FROM range(4) AS counted(runs)
),
readings AS (
    SELECT accepted.* FROM accepted JOIN watermarks ON runs = run - 1
    WHERE (time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE <= closed) IS NOT TRUE
),
stages AS (
    SELECT * FROM (VALUES ('before', 2), ('compacted', 2), ('resumed', 3)) AS named(stage, runs)
    JOIN watermarks USING (runs)
),
silver AS (SELECT * FROM {{window_stats}} JOIN stages ON window_end <= closed),
stored AS (
    SELECT 'bronze' AS layer, stage, vehicle_id, severity, NULL AS event_count
    FROM bronze JOIN stages ON run <= runs LEFT JOIN {{severities}} USING (event_type)
    UNION ALL SELECT 'silver', stage, vehicle_id, severity, event_count FROM silver
    UNION ALL
    SELECT 'gold', stage, vehicle_id,
        first(severity ORDER BY window_end DESC, route_id NULLS LAST), NULL
    FROM silver GROUP BY stage, vehicle_id
)
SELECT layer, stage, count(vehicle_id) AS row_count, count(DISTINCT vehicle_id) AS vehicle_count,
    count(*) FILTER (severity != 'NORMAL') AS alert_rows,
    if(layer = 'silver', coalesce(sum(event_count), 0), NULL)::BIGINT AS silver_events
FROM stages CROSS JOIN (VALUES ('bronze'), ('silver'), ('gold')) AS layers(layer)
LEFT JOIN stored USING (layer, stage)
GROUP BY layer, stage
