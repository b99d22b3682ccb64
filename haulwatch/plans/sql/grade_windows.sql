SELECT vehicle_id, route_id, window_start, verdict[1] AS grade, verdict[2] AS graded_type
FROM (
    SELECT *, CASE
        WHEN max_engine_temp_c > 110 THEN ['CRITICAL', 'engine_overheat']
        WHEN min_fuel_pct < 15 THEN ['WARNING', 'fuel_critical']
        WHEN rated_max_speed > 0 AND max_speed_kmh::DOUBLE * 100 > rated_max_speed * 115
            THEN ['WARNING', 'speed_breach']
        WHEN max_engine_temp_c > 95 THEN ['WARNING', 'engine_overheat']
        WHEN anomaly_event_count >= 3 THEN ['WARNING', 'multi_anomaly']
        ELSE ['NORMAL', 'normal'] END AS verdict
    FROM window_history
)
