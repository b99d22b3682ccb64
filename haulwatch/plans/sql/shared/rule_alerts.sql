SELECT kafka_partition, kafka_offset, vehicle_id, route_id, event_time,
    rule_label AS alert_type, severity
FROM {{rule_labels}} r JOIN {{severities}} s ON s.event_type = r.rule_label
