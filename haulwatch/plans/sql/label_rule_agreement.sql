WITH readings AS (SELECT * FROM raw_telemetry)
SELECT event_type AS device_label, rule_label, count(*) AS reading_count,
    count(DISTINCT vehicle_id) AS vehicle_count,
    count(*) / sum(count(*)) OVER (PARTITION BY event_type) AS label_share
FROM {{rule_labels}}
GROUP BY event_type, rule_label
