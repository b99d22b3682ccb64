WITH RECURSIVE kept(pass, vehicle_id, temp) AS (
    SELECT 0, vehicle_id, engine_temp_c::DOUBLE
    FROM (SELECT DISTINCT * FROM raw_telemetry)
    WHERE engine_temp_c IS NOT NULL
    UNION ALL
    SELECT pass + 1, vehicle_id, temp
    FROM kept
    WHERE pass < 10
    WINDOW vehicle AS (PARTITION BY vehicle_id)
    QUALIFY abs(temp - avg(temp) OVER vehicle) <= 3 * stddev_pop(temp) OVER vehicle + 0.001
),
passes AS (
    SELECT vehicle_id, pass, count(*) AS size, avg(temp) AS mean, stddev_pop(temp) AS deviation
    FROM kept
    GROUP BY ALL
)
SELECT vehicle_id, max(size) AS reading_count, min(size) AS kept_count,
    (count(DISTINCT size) - 1)::INT AS rounds_used,
    arg_max(mean, pass) AS mean_temp_c, arg_max(mean + 3 * deviation, pass) AS upper_limit_c
FROM passes
GROUP BY vehicle_id
