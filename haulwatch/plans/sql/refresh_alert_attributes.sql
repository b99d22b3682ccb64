SELECT a.vehicle_id, alert_id,
    if(v.vehicle_id IS NULL, a.driver_name, v.driver_name) AS driver_name,
    if(v.vehicle_id IS NULL, a.route_name, v.route_name) AS route_name,
    if(v.vehicle_id IS NULL, a.home_depot, v.home_depot) AS home_depot,
    alert_status,
    v.vehicle_id IS NOT NULL AND (a.driver_name IS DISTINCT FROM v.driver_name
        OR a.route_name IS DISTINCT FROM v.route_name
        OR a.home_depot IS DISTINCT FROM v.home_depot) AS refreshed
FROM alert_snapshot a LEFT JOIN vehicle_dimension v ON v.vehicle_id = a.vehicle_id
