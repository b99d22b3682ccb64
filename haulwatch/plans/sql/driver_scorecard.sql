WITH rated AS (
    SELECT *, coalesce(
        sum(anomaly_event_count) OVER route / nullif(sum(event_count) OVER route, 0), 0) AS rate
    FROM (SELECT DISTINCT * FROM window_history)
    WINDOW route AS (PARTITION BY route_id)
),
scores AS (
    SELECT home_depot, driver_name, count(*) AS window_count,
        count(*) FILTER (
            rated_max_speed > 0 AND max_speed_kmh::DOUBLE * 100 > rated_max_speed * 115
        ) AS speeding_windows,
        sum(anomaly_event_count)::BIGINT AS anomaly_events,
        sum(event_count * rate) AS expected_anomalies,
        anomaly_events / nullif(expected_anomalies, 0) AS risk_ratio
    FROM rated
    WHERE driver_name IS NOT NULL
    GROUP BY home_depot, driver_name
)
SELECT *, dense_rank() OVER (
    PARTITION BY home_depot ORDER BY round(risk_ratio, 6) DESC NULLS LAST)::INT AS depot_rank
FROM scores
