WITH bronze AS (
    SELECT *, kafka_enqueue_time + INTERVAL 30 MINUTE
        < (SELECT max(kafka_enqueue_time) FROM telemetry_messages) AS is_first_run
    FROM {{decoded_messages}}
),
accepted AS (SELECT * FROM bronze WHERE event_time <= kafka_enqueue_time + INTERVAL 5 MINUTE),
loss AS (SELECT max(event_time) - INTERVAL 1 MINUTE AS closed FROM accepted WHERE is_first_run),
readings AS (
    SELECT * FROM accepted
    WHERE is_first_run OR (time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE
        <= (SELECT closed FROM loss)) IS NOT TRUE
),
silver AS (
    SELECT vehicle_id, count(*) AS windows, sum(event_count)::BIGINT AS events,
        count(*) FILTER (window_end <= (SELECT closed FROM loss)) AS earlier,
        max(window_end) AS newest_end,
        first(if(severity = 'NORMAL', 'RESOLVED', 'OPEN')
            ORDER BY window_end DESC, route_id NULLS LAST) AS alert_status
    FROM {{closed_windows}}
    GROUP BY vehicle_id
)
SELECT vehicle_id, bronze_before, bronze_added, coalesce(earlier, 0) AS windows_before,
    coalesce(windows - earlier, 0) AS windows_added, coalesce(events, 0) AS silver_events,
    newest_end AS window_end, alert_status
FROM (
    SELECT vehicle_id, count(*) FILTER (is_first_run) AS bronze_before,
        count(*) FILTER (NOT is_first_run) AS bronze_added
    FROM bronze GROUP BY vehicle_id
)
LEFT JOIN silver USING (vehicle_id)
