SELECT * FROM window_history
QUALIFY row_number() OVER (PARTITION BY vehicle_id, window_start ORDER BY route_id NULLS LAST) = 1
