WITH readings AS {{decoded_messages}}
SELECT * FROM {{rule_alerts}}
