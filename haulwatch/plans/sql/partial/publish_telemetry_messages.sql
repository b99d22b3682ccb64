SELECT kafka_partition, kafka_offset, vehicle_id AS msg_key FROM raw_telemetry
