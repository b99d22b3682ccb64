WITH records AS (
    SELECT line_no, csv_line,
        regexp_extract_all(',' || csv_line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS written
    FROM vehicle_csv_lines
),
lines AS (
    SELECT line_no, [
        nullif(if(starts_with(w, '"'), replace(w[2:-2], '""', '"'), w), '') FOR w IN written
    ] AS f
    FROM records
    WHERE len(written) = 8 AND array_to_string(written, ',') = csv_line
)
SELECT f[1] AS vehicle_id, f[2] AS driver_name, f[3] AS route_id, f[4] AS route_name,
    f[5] AS vehicle_type, try_cast(f[6] AS BIGINT) AS max_speed_kmh,
    try_cast(f[7] AS BIGINT) AS capacity_kg, f[8] AS home_depot
FROM lines
WHERE f[1] IS NOT NULL
    AND regexp_full_match(coalesce(f[6], '0'), '[0-9]{1,9}')
    AND regexp_full_match(coalesce(f[7], '0'), '[0-9]{1,9}')
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY line_no DESC) = 1
