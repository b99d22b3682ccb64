WITH readings AS (SELECT * FROM raw_telemetry)
SELECT * FROM {{rule_alerts}}
