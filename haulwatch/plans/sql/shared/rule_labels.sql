-- The rows of `readings`, which the enclosing query defines, with the label of the first rule met.
SELECT r.*, CASE
    WHEN engine_temp_c > 110 THEN 'engine_overheat'
    WHEN fuel_pct < 15 THEN 'fuel_critical'
    WHEN max_speed_kmh > 0 AND speed_kmh::DOUBLE * 100 > 115 * max_speed_kmh THEN 'speed_breach'
    WHEN lat IS NULL OR lon IS NULL THEN 'gps_signal_loss'
    WHEN lat NOT BETWEEN lat_min AND lat_max OR lon NOT BETWEEN lon_min AND lon_max
        THEN 'route_deviation'
    ELSE 'normal' END AS rule_label
FROM readings r
LEFT JOIN vehicle_dimension v ON v.vehicle_id = r.vehicle_id
LEFT JOIN route_bounds b ON b.route_id = r.route_id
