SELECT route_id, severity, count(*) AS event_count, max(kafka_enqueue_time) AS last_enqueue_time
FROM {{classified_readings}}
GROUP BY ALL
