WITH clock AS (SELECT max(ingestion_time) AS now FROM raw_telemetry),
due AS (
    SELECT route_id,
        CASE WHEN arrived_at IS NULL OR arrived_at > now THEN 'overdue'
            WHEN arrived_at > promised_at THEN 'late' ELSE 'on_time' END AS outcome,
        (epoch_us(if(outcome = 'overdue', now, arrived_at)) - epoch_us(promised_at)) / 1e6 AS delay,
        (epoch_us(promised_at) - (
            SELECT min(epoch_us(ingestion_time)) FROM raw_telemetry r
            WHERE r.vehicle_id = d.vehicle_id AND event_type != 'normal'
                AND event_time >= departed_at AND ingestion_time < least(promised_at, arrived_at)
        )) / 1e6 AS notice
    FROM deliveries d, clock
    WHERE promised_at <= now
)
SELECT route_id, outcome, count(*) AS delivery_count,
    count(*) / sum(count(*)) OVER (PARTITION BY route_id) AS route_share,
    avg(delay) AS avg_delay_s, max(delay) AS max_delay_s,
    count(notice) AS warned_count, avg(notice) AS avg_notice_s
FROM due
GROUP BY route_id, outcome
