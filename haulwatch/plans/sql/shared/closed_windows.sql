SELECT * FROM {{window_stats}}
WHERE window_start + INTERVAL 2 MINUTE <= (SELECT max(event_time) FROM readings)
