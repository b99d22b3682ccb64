SELECT vehicle_type, sensor, count(*) AS value_count,
    min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value
FROM (UNPIVOT raw_telemetry ON speed_kmh, engine_temp_c, fuel_pct INTO NAME sensor VALUE value)
LEFT JOIN vehicle_dimension USING (vehicle_id)
GROUP BY ALL
