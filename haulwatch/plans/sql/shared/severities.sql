-- The labels that are not NORMAL, with their severity.
SELECT * FROM (VALUES
    ('engine_overheat', 'CRITICAL'),
    ('fuel_critical', 'HIGH'), ('engine_vibration', 'HIGH'), ('battery_failure', 'HIGH'),
    ('speed_breach', 'MEDIUM'), ('harsh_braking', 'MEDIUM'), ('route_deviation', 'MEDIUM'),
    ('gps_signal_loss', 'LOW')
) AS severities(event_type, severity)
