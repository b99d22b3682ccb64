WITH critical AS (
    SELECT vehicle_id, event_time AS onset_time, max(engine_temp_c) AS onset_temp_c
    FROM {{timed_readings}}
    WHERE engine_temp_c > 110
    GROUP BY ALL
)
SELECT c.*, count(event_time) AS prior_readings,
    avg(speed_kmh) AS prior_avg_speed_kmh, avg(engine_temp_c) AS prior_avg_temp_c,
    min(event_time) FILTER (engine_temp_c > 95) AS first_warning_time
FROM critical c LEFT JOIN {{timed_readings}} r ON r.vehicle_id = c.vehicle_id
    AND event_time >= onset_time - INTERVAL 5 MINUTE AND event_time < onset_time
GROUP BY ALL
HAVING count(*) FILTER (engine_temp_c > 110) = 0
