SELECT max(event_time) - INTERVAL 1 MINUTE FROM {{trusted_readings}}
