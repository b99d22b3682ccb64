SELECT *, if(severity = 'NORMAL', 'RESOLVED', 'OPEN') AS alert_status
FROM window_history
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id ORDER BY window_end DESC, route_id NULLS LAST) = 1
