WITH bronze AS {{decoded_messages}},
accepted AS (
    SELECT *, kafka_enqueue_time + INTERVAL 30 MINUTE
        < (SELECT max(kafka_enqueue_time) FROM telemetry_messages) AS is_first_run
    FROM bronze
    WHERE event_time <= kafka_enqueue_time + INTERVAL 5 MINUTE
),
readings AS (
    SELECT * FROM accepted
    WHERE is_first_run OR (time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 2 MINUTE
        <= (SELECT max(event_time) FROM accepted WHERE is_first_run)) IS NOT TRUE
),
silver AS (
    SELECT vehicle_id, count(*) AS windows, sum(event_count)::BIGINT AS events,
        max(window_end) AS newest_end,
        first(if(severity = 'NORMAL', 'RESOLVED', 'OPEN')
            ORDER BY window_end DESC, route_id NULLS LAST) AS alert_status
    FROM {{closed_windows}}
    GROUP BY vehicle_id
)
SELECT vehicle_id, bronze_rows, coalesce(windows, 0) AS silver_windows,
    coalesce(events, 0) AS silver_events, newest_end AS window_end, alert_status
FROM (SELECT vehicle_id, count(*) AS bronze_rows FROM bronze GROUP BY vehicle_id)
LEFT JOIN silver USING (vehicle_id)
