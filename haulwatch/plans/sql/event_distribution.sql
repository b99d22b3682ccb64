SELECT event_type AS alert_type, severity, count(*) AS event_count
FROM {{classified_readings}}
GROUP BY ALL
