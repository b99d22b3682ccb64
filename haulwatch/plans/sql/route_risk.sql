SELECT *, dense_rank() OVER (ORDER BY anomaly_rate DESC NULLS LAST)::INT AS risk_rank
FROM (
    SELECT route_name, sum(event_count)::BIGINT AS total_events,
        sum(anomaly_event_count)::BIGINT AS anomaly_events,
        anomaly_events / nullif(total_events, 0) AS anomaly_rate
    FROM window_history
    GROUP BY route_name
)
