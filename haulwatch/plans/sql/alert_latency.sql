SELECT time_bucket(INTERVAL 1 HOUR, ingestion_time) AS hour_start, severity,
    count(*) AS window_count,
    min(delay_s) AS min_delay_s, avg(delay_s) AS avg_delay_s, max(delay_s) AS max_delay_s,
    count(*) FILTER (delay_s > 60) AS over_target,
    count(*) FILTER (delay_s > 1800) AS over_batch_lag
FROM (
    SELECT DISTINCT *, (epoch_us(ingestion_time) - epoch_us(window_end)) / 1e6 AS delay_s
    FROM window_history
)
WHERE severity != 'NORMAL'
GROUP BY ALL
