WITH readings AS {{decoded_messages}}
SELECT * EXCLUDE (route_id, max_speed_kmh, max_engine_temp_c, event_count, vehicle_type),
    if(severity = 'NORMAL', 'RESOLVED', 'OPEN') AS alert_status
FROM {{closed_windows}}
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id ORDER BY window_end DESC, route_id NULLS LAST) = 1
