SELECT event_type, count(*) AS event_count, count(*) / sum(count(*)) OVER () AS anomaly_share,
    sum(count(*)) OVER () / (SELECT count(*) FROM raw_telemetry) AS overall_anomaly_rate
FROM raw_telemetry
WHERE event_type != 'normal'
GROUP BY event_type
