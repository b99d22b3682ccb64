SELECT alert_type, severity, count(*) AS window_count FROM window_history GROUP BY ALL
