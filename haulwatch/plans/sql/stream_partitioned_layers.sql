WITH readings AS {{decoded_messages}}
SELECT 'bronze' AS layer, make_timestamp(epoch_us(kafka_enqueue_time))::DATE AS partition_date,
    route_id, count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicle_count,
    count(*) AS reading_count, min(event_time) AS first_time, max(event_time) AS last_time
FROM readings GROUP BY ALL
UNION ALL
SELECT 'silver', make_timestamp(epoch_us(window_start))::DATE, route_id, count(*),
    count(DISTINCT vehicle_id), sum(event_count)::BIGINT, min(window_start), max(window_start)
FROM {{closed_windows}} GROUP BY ALL
